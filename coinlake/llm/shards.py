"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns POINTS points of a ring of 64-bit hashes.  A row belongs to the next point
clockwise of its key's hash.  No shard takes more than its load: rows that overflow a full shard
continue clockwise to the next point whose shard has room.  So loads are balanced by construction,
and since the points of a shard do not depend on the number of shards, a new shard moves few rows
besides those that it takes.

Rows are counted per arc between two points.  Where they overflow to is decided on these counts,
whose number is fixed by the ring and not by the data; rows themselves are only numbered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.ranks import numbered
from coinlake.llm.words import mix, stored
from coinlake.session import new_work_dir

POINTS = 256  # of each shard
FILE_ROWS = 1_000_000


def ring(shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all points in ascending order, and the shard that owns each."""
    points = mix((np.arange(shards * POINTS, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(points)
    return points[order], order // POINTS


def capacities(rows: int, shards: int, slack: float = 0.0) -> np.ndarray:
    """Most rows of each shard.  Without slack they add up to ``rows``, so counts differ by one at most."""
    if slack:
        return np.full(shards, int(np.ceil(rows * (1 + slack) / shards)))
    return rows // shards + (np.arange(shards) < rows % shards)


def spread(loads: np.ndarray, owners: np.ndarray, room: np.ndarray) -> pd.DataFrame:
    """Where the rows of every arc go: runs of rows with ``arc``, ``first`` (the run's first row
    within the arc), ``shard`` and ``slot`` (that row's place in the shard)."""
    left, done, used, runs = loads.copy(), np.zeros_like(loads), np.zeros_like(room), []
    for step in range(len(loads)):
        arcs = np.flatnonzero(left)
        if not len(arcs):
            break
        target = owners[(arcs + step) % len(loads)]
        arcs, target = (x[np.argsort(target, kind="stable")] for x in (arcs, target))
        before = np.cumsum(left[arcs]) - left[arcs]
        before -= before[np.searchsorted(target, target)]
        taken = np.clip((room - used)[target] - before, 0, left[arcs])
        some = taken > 0
        runs.append(pd.DataFrame({"arc": arcs, "first": done[arcs], "shard": target, "slot": used[target] + before})[some])
        left[arcs] -= taken
        done[arcs] += taken
        np.add.at(used, target, taken)
    return pd.concat(runs) if runs else pd.DataFrame({"arc": [], "first": [], "shard": [], "slot": []})


def assign(rows: DataFrame, shards: int, key: str, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, from 0 without gaps).

    ``slack`` lets a shard hold so much more than an equal part, which moves fewer rows when the
    number of shards changes; without it, shards differ by one row at most.  Rows with a null key
    hash alike and overflow like others; equal rows are placed one by one.  Input columns named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "shards")
    points, owners = ring(shards)

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, place.to_numpy().view(np.uint64)) % len(points))

    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    packed = rows.select(F.struct(*kept).alias("row"), F.xxhash64(key).alias("place"))
    packed = stored(packed.select("row", "place", arc_of("place").alias("arc"), F.xxhash64("row").alias("content")), folder, "rows")
    loads = np.zeros(len(points), np.int64)
    for r in packed.groupBy("arc").count().collect():  # one row for each arc at most
        loads[r["arc"]] = r["count"]

    runs = spread(loads, owners, capacities(int(loads.sum()), shards, slack))
    ways = [(int(arc), [tuple(map(int, x)) for x in part[["first", "shard", "slot"]].to_numpy()]) for arc, part in runs.groupby("arc")]
    ways = spark.createDataFrame(ways, "arc int, runs array<struct<first: bigint, shard: int, slot: bigint>>")
    run = F.element_at(F.filter("runs", lambda x: x["first"] <= F.col("number")), -1)
    placed = numbered(packed, "arc", ["place", "content"], folder).join(F.broadcast(ways), "arc").withColumn("run", run)
    return placed.select("row.*", "run.shard", (F.col("run.slot") + F.col("number") - F.col("run.first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int, key: str, slack: float = 0.0) -> DataFrame:
    """Write ``docs`` under ``folder``, one subfolder for each shard with its rows in the order of
    their slots, and return the table.  Only keys are numbered and joined back, so whole rows are
    shuffled twice however the shards fill."""
    work = new_work_dir(docs.sparkSession, "shard-rows")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = stored(docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("id")), work, "rows")
    places = assign(rows.select(F.col("row")[key].alias("key"), "id"), shards, "key", slack)
    whole = rows.join(places.select("id", "shard", "slot"), "id").select("row.*", "shard", "slot")
    files = whole.repartition("shard", F.floor(F.col("slot") / FILE_ROWS)).sortWithinPartitions("shard", "slot")
    files.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)
