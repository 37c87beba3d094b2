"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's set holds its distinct five-word shingles (A-Z lower-cased); a shorter text is one
shingle.  Two documents are linked if the sets share at least three quarters of their union.

The signature of a set has 40 symbols of 16 bits, each from the least value of one hash function
over the set, so two symbols agree with the probability that equals the sets' similarity.
Signatures are cut into 10 chunks of 4 symbols.  By the pigeonhole principle, signatures that
differ in at most 19 symbols have a chunk with at most one difference.  Each chunk is therefore
indexed four times, each time without one of its symbols, and equal index keys find every pair
within the threshold.  At a similarity of exactly 0.75, a pair escapes all keys about twice in a
million pairs.

Documents with equal sets are merged first.  Then each key links its documents to its least one
only, and links are confirmed on the full sets.  Documents that keys connect but confirmed links
do not may still be linked among themselves.  They are compared in blocks of bounded size, which
give back no pairs but one link for each two components that belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.components import components
from coinlake.llm.words import mix, split_words, stored, text_chunks
from coinlake.session import new_work_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
CHUNKS, CHUNK_SYMBOLS = 10, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = 2 * CHUNKS - 1
BLOCK = 256  # documents
SLICE = 8192  # shingles

_SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS, _SHIFTS = _SEEDS[:SYMBOLS] | np.uint64(1), _SEEDS[SYMBOLS:]

SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, one text after the other, and their numbers."""
    words = split_words(texts, lower=True)
    n, counts = SHINGLE_WORDS, words.counts
    hashes = np.append(words.hashes()[words.ids] if len(words.ids) else np.zeros(0, np.uint64), np.zeros(n, np.uint64))
    last = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(words.ids))
    starts = place[(place + n <= last) | ((place == last - np.repeat(counts, counts)) & (place + n > last))]
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(n):
        inside = starts + i < last[starts] if len(starts) else np.zeros(0, bool)
        shingles = mix(shingles * np.uint64(3) + np.where(inside, hashes[starts + i], np.uint64(i)))
    each = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    sets = [np.unique(x) for x in np.split(shingles, np.cumsum(each)[:-1])]
    return np.concatenate(sets), np.array([len(x) for x in sets])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        members, sizes = shingle_sets(batch["text"])
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        signatures = np.zeros((len(sizes), SYMBOLS), np.uint16)
        ids = np.zeros((2, len(sizes)), np.uint64)
        if len(full):
            for i in range(SYMBOLS):
                least = np.minimum.reduceat((members ^ _SHIFTS[i]) * _FACTORS[i], starts)
                signatures[full, i] = mix(least) & np.uint64(0xFFFF)
            ids[0, full] = np.add.reduceat(members, starts)
            ids[1, full] = np.add.reduceat(mix(members), starts)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "set_a": ids[0].view(np.int64),
            "set_b": ids[1].view(np.int64),
            "signature": [x.tobytes() for x in signatures],
        })


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of a signature without each of its symbols in turn."""
    for batch in batches:
        if not batch.num_rows:
            continue
        symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
        keys = []
        for left_out in range(CHUNK_SYMBOLS):
            kept = np.delete(symbols, left_out, axis=2).astype(np.uint64)
            packed = (kept << (np.arange(CHUNK_SYMBOLS - 1, dtype=np.uint64) * np.uint64(16))).sum(axis=2, dtype=np.uint64)
            keys.append(mix(packed + np.uint64(left_out << 56) + (np.arange(CHUNKS, dtype=np.uint64) << np.uint64(48))))
        keys = np.concatenate(keys, axis=1)
        yield pa.RecordBatch.from_pydict({
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]), "key": keys.reshape(-1).view(np.int64)
        })


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures differ in at most MAX_DISTANCE symbols."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, SYMBOLS) for c in ("signature_a", "signature_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a != b).sum(axis=1) <= MAX_DISTANCE))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets are similar enough."""
    for batch in text_chunks(batches, "text_a", 4 << 20):
        texts, place = np.unique(np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]), return_index=True)
        members, sizes = shingle_sets(pa.concat_arrays([batch["text_a"], batch["text_b"]]).take(pa.array(place)))
        sets = dict(zip(texts.tolist(), np.split(members, np.cumsum(sizes)[:-1])))
        pairs = [(sets[a], sets[b]) for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist())]
        shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs])
        total = np.array([len(a) + len(b) for a, b in pairs]) - shared
        yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= SIMILAR_PERCENT * total))


def _join_components(table: pa.Table) -> pa.Table:
    """Of the documents of two blocks, one link for each pair of components that has any."""
    doc_ids, owners = table["doc_id"].to_numpy(), table["component"].to_numpy()
    members, sizes = shingle_sets(table["text"].combine_chunks())
    _, place, uses = np.unique(members, return_inverse=True, return_counts=True)
    # A shingle of one document only is in no intersection.
    common = uses[place] > 1
    columns = (np.cumsum(uses > 1) - 1)[place[common]]
    rows = np.repeat(np.arange(len(sizes)), sizes)[common]
    by_column = np.argsort(columns, kind="stable")
    rows, columns = rows[by_column], columns[by_column]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, SLICE):
        part = slice(*np.searchsorted(columns, [start, start + SLICE]))
        holds = np.zeros((len(sizes), SLICE), np.float32)
        holds[rows[part], columns[part] - start] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    a, b = np.nonzero(linked & (owners[:, None] > owners[None, :]))
    _, one = np.unique(np.stack([owners[a], owners[b]]), axis=1, return_index=True)
    return pa.table({"a": doc_ids[a[one]], "b": doc_ids[b[one]]})


def _links_between(groups: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the components ``found`` inside each group of ``groups``."""
    placed = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    blocks = sizes.filter("x < y").select("group", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = placed.join(blocks, "group").join(texts, "doc_id").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    partners = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = partners.select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component", "text")
    return pairs.groupBy("group", "i", "j").applyInArrow(_join_components, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    The component of a document is the least id that links reach, its own included; that
    document is kept.  A null, empty or white-space text has no shingles and no links.  Ids are
    distinct integers; rows with a null id are left out, and every other row is returned, repeated
    ones too.  Other columns are ignored; an empty table gives an empty result.
    """
    folder = new_work_dir(docs.sparkSession, "near-dup")
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    sketches = stored(texts.mapInArrow(_sketch, SKETCH), folder, "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    full = sketches.filter("n_shingles > 0")
    classes = stored(full.groupBy(same).agg(F.min("doc_id").alias("least"), F.any_value("signature").alias("signature")), folder, "classes")

    signed = classes.select(F.col("least").alias("doc_id"), "signature")
    keys = stored(signed.mapInArrow(_index_keys, "doc_id bigint, key bigint"), folder, "keys")
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last").select("key", "b")
    pairs = stored(keys.join(leaders, "key").select(F.col("doc_id").alias("a"), "b").filter("a != b").distinct(), folder, "star-pairs")
    links = stored(_confirmed(pairs, signed, texts), folder, "star-links")
    found = components(links)

    more = stored(_links_between(components(pairs), found, texts), folder, "other-links")
    found = components(links.union(more))

    labels = classes.join(found.withColumnRenamed("node", "least"), "least", "left").select(*same, F.coalesce("component", "least").alias("component_id"))
    out = sketches.select("doc_id", *same).join(stored(labels, folder, "labels"), same, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _confirmed(pairs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are close by signature and, on their full sets, similar enough."""
    one = lambda df, value, side: df.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}"))
    close = pairs.join(one(signed, "signature", "a"), "a").join(one(signed, "signature", "b"), "b").mapInArrow(_distances, "a bigint, b bigint")
    return close.join(one(texts, "text", "a"), "a").join(one(texts, "text", "b"), "b").mapInArrow(_confirm, "a bigint, b bigint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component; of rows that share id and text, one stays.

    Rows with a null id stay.  Only short lists of ids are joined, so texts are not shuffled unless
    their ids repeat.
    """
    removed = near_duplicates(docs, doc_id, text).filter("not kept").select(F.col("doc_id").alias(doc_id))
    left = docs.join(removed.distinct(), doc_id, "left_anti")
    repeated = docs.groupBy(doc_id).count().filter("count > 1").select(doc_id)
    return left.join(repeated, doc_id, "left_anti").unionByName(left.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id, text]))
