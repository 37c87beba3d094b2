"""No text or use is lost to a limit that the result did not ask for.  All texts are made up."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from coinlake.llm import lm_score, mixing, near_dup


def test_unlike_texts_that_share_an_id_all_stay(spark):
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (3, texts[2]), (None, "x"), (None, "x")]
    out = near_dup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2]), (None, "x"), (None, "x")], key=str)


def test_a_least_rate_is_part_of_the_solution(spark):
    words = {"a": "alpha beta gamma", "b": "delta epsilon zeta"}
    docs = spark.range(400).select("id", F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("domain"))
    text = F.when(F.col("id") % 40 == 1, F.concat_ws(" ", *map(F.lit, words.values()))).when(F.col("domain") == "a", words["a"]).otherwise(words["b"])
    docs = docs.withColumn("text", text)
    model = mixing.train_domains(docs, ["a", "b"], domain="domain", key="id")
    rows = mixing.mix_domains(docs, model, {"a": 0.6, "b": 0.4}, least_rate=1.0).collect()
    assert min(r.rate for r in rows) >= 1
    used = sum(r.rate * r.n_tokens * np.array(r.shares) for r in rows)
    assert np.allclose(used / used.sum(), [0.6, 0.4], atol=0.01)


def test_scoring_a_chunk_needs_little_memory_per_token():
    text = " ".join(f"w{i % 997}" for i in range(500_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text], "role": pa.array([lm_score.TRAINING], pa.int32())})
    chunk = pa.Table.from_batches(lm_score._encode([batch]))
    requests = pa.Table.from_batches(lm_score._request(1)(chunk.to_batches()))
    totals = lm_score._add_up(requests)
    tracemalloc.start()
    scores = lm_score._score(1, 500_001, 998, np.full((65, 3), 1 / 3))(chunk, totals)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores["n_known"].to_pylist() == [500_001]
    assert peak < 50 * 500_001
