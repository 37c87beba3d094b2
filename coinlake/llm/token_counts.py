"""Token counts of whole texts by looking up the lengths of their pre-tokens.

A pre-token is a run of spaces with what follows it; no piece of the model spans two of them, so
a text's count is the sum over its pre-tokens.  Lengths come from two tiers: a compact table of
the corpus's frequent pre-tokens, broadcast to all workers, and for the rest the model itself,
whose answers each worker keeps.  Pre-tokens are never shuffled: to find the frequent ones, every
task reports at most a fixed number of its own most frequent ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.pieces import codec, read_model
from coinlake.llm.segment_cache import MAX_SEGMENTS, cut_at_spaces
from coinlake.llm.words import text_chunks

FREQUENT = 50_000  # entries of the broadcast table, a few MB
PER_TASK = 5_000


def _most_frequent(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's most frequent pre-tokens.  When too many are held, the rarer ones are let go;
    that can change the table's choice, but no count."""
    pieces, counts = codec(model), Counter()
    for batch in text_chunks(batches, "text"):
        segments = cut_at_spaces(pieces.plain(batch["text"]))[0].value_counts()
        counts.update(dict(zip(segments.field("values").to_pylist(), segments.field("counts").to_pylist())))
        if len(counts) > MAX_SEGMENTS:
            counts = Counter(dict(counts.most_common(MAX_SEGMENTS // 4)))
    top = counts.most_common(PER_TASK)
    yield pa.RecordBatch.from_pydict({"segment": pa.array([x for x, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})


def frequent_lengths(docs: DataFrame, model: Broadcast, text: str = "text") -> dict[str, int]:
    """Numbers of tokens of the corpus's most frequent pre-tokens, at most FREQUENT of them."""
    report = lambda batches: _most_frequent(model.value, batches)
    reported = docs.select(F.col(text).alias("text")).mapInArrow(report, "segment string, n bigint")
    top = reported.groupBy("segment").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "segment").limit(FREQUENT)
    segments = [r.segment for r in top.select("segment").collect()]
    return dict(zip(segments, codec(model.value).cache.lengths(segments).tolist()))


def count_tokens(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    No begin, end or other special token is added.  A null or empty text has no bytes and no
    tokens.  Repeated rows and null ids are kept; other columns are ignored; an empty table
    gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast(read_model(model_file))
    frequent = context.broadcast(frequent_lengths(docs, model, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = codec(model.value), frequent.value
        for batch in text_chunks(batches, "text", 4 << 20):
            segments, owners = cut_at_spaces(pieces.plain(batch["text"]))
            segments = segments.dictionary_encode()
            distinct = segments.dictionary.to_pylist()
            # Every pre-token has a token at least, so 0 marks a miss.
            lengths = np.fromiter(map(known.get, distinct, repeat(0)), np.int64, len(distinct))
            missed = np.flatnonzero(lengths == 0)
            lengths[missed] = pieces.cache.lengths([distinct[i] for i in missed])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()),
                "n_tokens": np.bincount(owners, lengths[segments.indices.to_numpy(zero_copy_only=False)], batch.num_rows).astype(np.int64),
            })

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = rows.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
