"""Sharding on the consistent-hash ring."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinlake.llm import shards


def _placed(df):
    slots = defaultdict(list)
    for r in df.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return {s: len(x) for s, x in slots.items()}


def test_rows_overflow_clockwise_to_the_next_shard_with_room():
    owners, loads, room = np.array([0, 1, 0, 2, 1]), np.array([5, 1, 4, 0, 3]), np.array([6, 4, 3])
    runs = shards.spread(loads, owners, room)
    went = {(r.arc, r.first): (r.shard, r.slot) for r in runs.itertuples()}
    # Arc 2 finds room for one row at home and for three at its next point; nothing is left over.
    assert went == {(0, 0): (0, 0), (1, 0): (1, 0), (2, 0): (0, 5), (2, 1): (2, 0), (4, 0): (1, 1)}


@pytest.mark.parametrize("n, parts", [(0, 4), (3, 4), (1000, 7)])
def test_shards_differ_by_one_row_at_most(spark, n, parts):
    # A third of the keys are null, a third are equal.
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, 1).otherwise(F.col("id"))
    rows = spark.range(n).select(key.alias("key"), F.lit("mine").alias("shard"), F.lit(None).cast("string").alias("note"))
    out = shards.assign(rows, parts, "key")
    assert out.columns == ["key", "note", "shard", "slot"]
    counts = _placed(out)
    assert sum(counts.values()) == n and all(n // parts <= c <= -(-n // parts) for c in counts.values())


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    moved = {}
    for slack in (0.0, 0.1):
        before, after = ({r.key: r.shard for r in shards.assign(rows, k, "key", slack).collect()} for k in (10, 11))
        moved[slack] = sum(before[k] != after[k] for k in before) / len(before)
        assert max(Counter(after.values()).values()) <= np.ceil(20_000 * (1 + slack) / 11)
    # A new shard of eleven must take 9 %; dealing by remainder would move 91 %.
    assert moved[0.0] < 0.2 and moved[0.1] < 0.13


def test_written_shards_hold_every_row_in_slot_order(spark, scratch_dir):
    rows = [(i % 40 if i % 5 else None, f"text {i}") for i in range(300)]
    out = shards.write_shards(spark.createDataFrame(rows, "key int, text string"), f"{scratch_dir}/shards", 6, "key")
    assert set(_placed(out).values()) == {50}
    assert Counter((r.key, r.text) for r in out.collect()) == Counter(rows)
    one = spark.read.parquet(f"{scratch_dir}/shards/shard=3").collect()
    assert [r.slot for r in one] == list(range(50))
