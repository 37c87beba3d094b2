"""Gapless numbers within groups of any size.

``row_number`` puts a whole group into one task.  Here rows are dealt out by ranges of (group,
order), so that a large group spans many tasks, and every row's number is its place in its range
plus the rows of the group in earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.words import stored


def numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2, ... in each ``group`` by ``order``, nulls first.

    Rows that are equal in ``order`` are numbered in the order in which they are read.  ``group``
    must not be null.  The names ``_tie`` and ``_part`` must be free.
    """
    keys = [group, *order, "_tie"]
    dealt = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
    ranges = stored(dealt.withColumn("_part", F.spark_partition_id()), folder, "ranges")
    sizes = ranges.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order, "_tie")) - 1
    placed = ranges.withColumn("_place", place).join(sizes.select(group, "_part", earlier.alias("_earlier")), [group, "_part"])
    return placed.select(*rows.columns, (F.col("_earlier") + F.col("_place")).alias("number"))
