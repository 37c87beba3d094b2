"""SentencePiece encoding with source offsets, and decoding.

Encoding first normalises the text: at each place the longest prefix that the model's compiled
character map holds is replaced, and every byte written remembers the source byte it comes from.
The normalised text is then cut before each run of spaces.  No piece spans such a cut, so the
pieces of a segment do not depend on its surroundings, and each distinct segment is merged only
once per worker.  At last the ends of the pieces are looked up in the alignment, which gives
every piece its span of bytes in the original text.

The model's file is read where the job is planned and travels to the tasks as bytes.
"""

from __future__ import annotations

import codecs
import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from coinlake.llm.segment_cache import SegmentCache
from coinlake.llm.words import text_chunks

SPACE = "▁"  # stands for a space inside pieces
ENCODED = "ids array<int>, starts array<int>, ends array<int>"


class CharacterMap:
    """The compiled map of a model: a double-array trie over byte strings and their replacements.

    Layout: the trie's size in bytes (32-bit little endian), its 32-bit units, then the
    replacements, each ended by a zero byte.  A unit holds its label in the low 8 bits, bit 8
    says that a value follows, and bits 10 to 30 are the offset to its children, shifted by 8
    more if bit 9 is set; a value is in the low 31 bits of the child for label 0.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``data[start:]`` in the map."""
        units, found = self.units, None
        at = self._children(units[0], 0)
        for i in range(start, len(data)):
            at ^= data[i]
            unit = units[at]
            if unit & 0x800000FF != data[i]:
                break
            has_value, at = unit >> 8 & 1, self._children(unit, at)
            if has_value:
                found = i + 1 - start, units[at] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _children(unit: int, at: int) -> int:
        return at ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The text with its prefixes replaced, and the source byte of each byte and of the end."""
        data, out, source, at = text.encode(), bytearray(), [], 0
        while at < len(data):
            match = self.longest(data, at)
            if match is None:
                length = next(n for n in (1, 2, 3, 4) if at + n == len(data) or data[at + n] & 0xC0 != 0x80)
                match = length, data[at:at + length]
            out += match[1]
            source += [at] * len(match[1])
            at += match[0]
        return out.decode(), np.array([*source, len(data)])


@dataclass(frozen=True)
class Encoded:
    """Pieces of some texts, one text after the other; ``counts`` are per text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class PieceCodec:
    """Encodes and decodes as the model's own library does, and keeps offsets."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model must add a space in front, keep all spaces and mark them inside pieces")
        if any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces):
            raise ValueError("a piece of the model spans two words")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        # Segments are normalised here, so the merges run on a copy of the model without a map.
        rules.ClearField("precompiled_charsmap")
        self.processor = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.surfaces = [self._surface(p) for p in spec.pieces]
        self.lengths = np.array([len(x) for x in self.surfaces])
        self.space_id = self.processor.piece_to_id(SPACE)
        self.cache = SegmentCache(self._merge)

    @staticmethod
    def _surface(piece: sentencepiece_model_pb2.ModelProto.SentencePiece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == piece.CONTROL:
            return b""
        return " ⁇ ".encode() if piece.type == piece.UNKNOWN else piece.piece.replace(SPACE, " ").encode()

    def _merge(self, segments: list[str]) -> list[list[int]]:
        # Nothing but the added space is left of a last segment that is empty.
        return [ids or [self.space_id] for ids in self.processor.encode(segments, num_threads=1)]

    def plain(self, texts: pa.Array) -> pa.Array:
        """Normalised texts with spaces as spaces."""
        if self.map:
            texts = pa.array([x and self.map.normalize(x)[0] for x in texts.to_pylist()], pa.string())
        return pc.replace_substring(texts, SPACE, " ")

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of the pieces and their spans of bytes in the source; a null text has none."""
        ids, counts = self.cache.encode_texts(self.plain(texts))
        ends = np.cumsum(self.lengths[ids])
        first = np.cumsum(counts) - counts
        base = np.append(0, ends)[first]
        # The space added in front has no source byte.
        ends = np.maximum(ends - np.repeat(base, counts) - 1, 0)
        starts = np.append(0, ends[:-1])
        starts[first[counts > 0]] = 0
        moved = np.ones(len(texts), bool) if self.map else pc.fill_null(pc.match_substring(texts, SPACE), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(moved & (counts > 0)):
            text = texts[i].as_py()
            text, source = self.map.normalize(text) if self.map else (text, np.arange(len(text.encode()) + 1))
            source, span = _widen(text, source), slice(first[i], first[i] + counts[i])
            starts[span], ends[span] = source[starts[span]], source[ends[span]]
        return Encoded(ids, starts, ends, counts)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no valid character become U+FFFD one by one."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.surfaces[i]), None)
        if first is not None and self.surfaces[first][:1] == b" " and first != self.processor.unk_id():
            data = data[1:]
        return data.decode(errors="coinlake.bytewise")


def _widen(text: str, source: np.ndarray) -> np.ndarray:
    """The alignment of a text in which each U+2581 (three bytes) counts as a space (one byte)."""
    if SPACE not in text:
        return source
    data = np.frombuffer(text.encode(), np.uint8)
    mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
    return np.delete(source, np.concatenate([mark + 1, mark + 2]))


def _bytewise(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("coinlake.bytewise", _bytewise)


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per worker process."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(values.astype(np.int32)))


def _encoded(pieces: PieceCodec, batch: pa.RecordBatch, columns: list[str], add_end: bool) -> pa.RecordBatch:
    """``columns`` of a batch with the ids and spans of its texts."""
    found, end = pieces.encode(batch["_text"]), pieces.processor.eos_id()
    ids, starts, ends, counts = found.ids, found.starts, found.ends, found.counts
    if add_end:
        place, size = np.cumsum(counts), pc.fill_null(pc.binary_length(batch["_text"]), 0).to_numpy(zero_copy_only=False)
        ids, starts, ends = np.insert(ids, place, end), np.insert(starts, place, size), np.insert(ends, place, size)
        counts = counts + 1
    return pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *(_lists(x, counts) for x in (ids, starts, ends))], [*columns, "ids", "starts", "ends"])


def _all_columns(pieces: PieceCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch


def encode(
    docs: DataFrame, model_file: str, text: str = "text", add_end: bool = True,
    then: Callable[[PieceCodec, pa.RecordBatch], pa.RecordBatch] = _all_columns, schema: str | None = None,
) -> DataFrame:
    """``docs`` with ``ids``, ``starts`` and ``ends`` in place of ``text``.

    ``starts`` and ``ends`` are byte offsets in the UTF-8 text; a character that splits into
    several byte pieces gives each its own byte.  ``add_end`` adds the model's end id, with an
    empty span at the end of the text.  ``then`` may turn each encoded batch into rows of
    ``schema`` in the same worker, so that ids need not leave it.

    A null or empty text has no other ids.  Columns of ``docs`` named like a new one are replaced;
    an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))
    kept = docs.drop(text, "ids", "starts", "ends")
    columns = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for batch in text_chunks(batches, "_text", 4 << 20):
            yield then(pieces, _encoded(pieces, batch, columns, add_end))

    rows = docs.select(*[docs[f"`{c}`"] for c in columns], docs[f"`{text}`"].alias("_text"))
    return rows.mapInArrow(run, schema or ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), ENCODED]))


def decode(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with one more column ``decoded``: the text of ``ids``; null ids give null."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))
    source = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for batch in batches:
            texts = pa.array([None if x is None else pieces.decode(x) for x in batch[ids].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return source.mapInArrow(run, StructType([*source.schema, StructField("decoded", StringType())]))
