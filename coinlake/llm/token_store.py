"""Token ids of documents in Parquet files that can be read selectively.

One row per document in ascending order of ids: the ids as a list column with a dictionary, or in
Parquet's delta encoding where a dictionary would grow too large, and small columns for selection (document, place among all
tokens, number of tokens).  Row groups are bounded in size and pages carry an index, so a reader
of a few documents, or of the small columns alone, fetches only their pages.

Files hold ranges of documents, so the place of a document is known from the totals of the files
before it; the totals, one row per file, are stored as a table of their own.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlake.llm.segment_cache import SegmentCache
from coinlake.llm.words import text_chunks

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
WRITER = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": PAGE_BYTES,
    "parquet.writer.version": "PARQUET_2_0",  # delta encodings for integers without dictionary
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}
MARK = "\x02"  # a control character that texts hardly ever hold


class WordTokenizer:
    """A tokenizer whose normalisation and splitting never reach over a space or line end."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        self.cache = SegmentCache(self._encode_segments)
        self.mark_ids = tokenizer.encode(MARK, add_special_tokens=False).ids
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        # Marks join upper and lower case letters differently, and special strings match by case.
        special = "|".join(re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values())
        self.fixed_case = rf"\p{{M}}{'|' + special if special else ''}"
        # Tokenizers that drop spaces and part words from punctuation read "word," as "word ,".
        self.parts_words = all(self._ids(f"ab{x}cd") == self._ids(f"ab {x}cd") for x in ",.")
        letters = string.ascii_lowercase
        alone = [x.id for x in tokenizer.model.tokenize(letters)] == self._ids(letters) and self._ids(f"{letters} ab") == [*self._ids(letters), *self._ids("ab")]
        self.plain_words = alone and not any(x.content.isalpha() for x in tokenizer.get_added_tokens_decoder().values())

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_segments(self, segments: list[str]) -> list[list[int]] | tuple[np.ndarray, np.ndarray]:
        """Ids of all segments.  Words of a-z alone need neither normalising nor splitting and go
        straight to the model."""
        plain = np.fromiter((self.plain_words and x.isascii() and x.isalpha() and x.islower() for x in segments), bool, len(segments))
        if not plain.any():
            return self._encode_words(segments)
        found = [[x.id for x in self.tokenizer.model.tokenize(segments[i])] for i in np.flatnonzero(plain)]
        others = self._encode_words([segments[i] for i in np.flatnonzero(~plain)]) if not plain.all() else []
        sizes = np.zeros(len(segments), np.int64)
        sizes[plain] = [len(x) for x in found]
        sizes[~plain] = others[1] if isinstance(others, tuple) else [len(x) for x in others]
        ids, of_plain = np.zeros(sizes.sum(), np.int32), np.repeat(plain, sizes)
        ids[of_plain] = np.fromiter(chain.from_iterable(found), np.int32)
        ids[~of_plain] = others[0] if isinstance(others, tuple) else np.fromiter(chain.from_iterable(others), np.int32)
        return ids, sizes

    def _encode_words(self, words: list[str]) -> list[list[int]] | tuple[np.ndarray, np.ndarray]:
        """Ids of all words.  A thousand words are encoded as one text with marks between them,
        which costs less than a thousand texts; if a word holds a mark itself, all go one by one."""
        encode = lambda texts: [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.mark_ids) != 1 or MARK in "".join(words):
            return encode(words)
        texts = [f" {MARK} ".join([*words[i:i + 1000], ""]) for i in range(0, len(words), 1000)]
        ids = np.concatenate([np.array(encode([x])[0], np.int32) for x in texts])
        ends = np.flatnonzero(ids == self.mark_ids[0])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order and their number per text.

        If the tokenizer lower-cases anyway, doing so first leaves fewer distinct words to encode.
        """
        texts = pc.replace_substring(texts, "\n", " ")
        if self.lowers:
            lower = pc.ascii_lower(texts)
            if not pc.any(pc.match_substring_regex(lower, self.fixed_case)).as_py():
                texts = lower
        if self.parts_words:
            texts = pc.replace_substring_regex(texts, "([A-Za-z])([,.])", r"\1 \2")
        return self.cache.encode_texts(texts)


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end it with ``end_id``, and write ``tokens`` and ``files`` to ``folder``.

    Special strings inside texts are encoded as the tokenizer does by default; no other special
    token is added.  A null or empty text is its end id alone.  Repeated rows are written one by
    one, null ids first.  Other columns are not written; an empty table gives empty tables.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, written = _tokenizer(definition.value), 0
        for batch in text_chunks(batches, "text", 4 << 20):
            ids, counts = tokenizer.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            bounds = np.append(0, np.cumsum(counts + 1))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()))
            columns = [batch["doc_id"], pa.array(bounds[:-1] + written), pa.array(counts + 1), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file_offset", "n_tokens", "ids"])
            written += len(ids)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, f"doc_id {kind}, file_offset bigint, n_tokens bigint, ids array<int>")
    tokens.write.options(**WRITER).parquet(f"{folder}/tokens")

    written = docs.sparkSession.read.parquet(f"{folder}/tokens")
    files = written.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.min("doc_id").alias("first_doc_id"), F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).coalesce(1).write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``."""
    tokens = spark.read.parquet(f"{folder}/tokens").withColumn("file_name", F.col("_metadata.file_name"))
    files = spark.read.parquet(f"{folder}/files").select("file_name", F.col("start").alias("file_start"))
    return tokens.join(files, "file_name").select("doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "n_tokens", "ids")
