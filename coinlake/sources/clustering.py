"""Clustering of a table on several keys at once, so that a filter on any of them skips most files.

Sorting by (coin, time) leaves every time in every coin's files.  Here each key is cut into ranges of
equally many rows, the bits of the range numbers are interleaved (a Z-order curve), and rows are laid
out by the result: a file holds a small box of all keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 6  # of each key's range number
SAMPLED_ROWS = 20_000


def _sortable(df: DataFrame, key: str) -> Column:
    """A key as text or number that sorts as the key does."""
    kind = df.schema[key].dataType
    return F.unix_micros(key) if isinstance(kind, T.TimestampType) else F.unix_date(key) if isinstance(kind, T.DateType) else F.col(key)


def interleaved(df: DataFrame, keys: list[str], files: int) -> DataFrame:
    """``df`` in about ``files`` partitions along the Z-order curve of ``keys``, each sorted by them.

    The ranges come from a sample of bounded size.  Equal values share a range number, and a
    hot value uses up the numbers of as many ranges as it fills, so its rows are told apart by the other
    keys.
    """
    columns = {key: _sortable(df, key) for key in keys}
    part = min(1.0, SAMPLED_ROWS / max(df.count(), 1))
    sample = df.select(*[c.alias(k) for k, c in columns.items()]).sample(part, 7).collect()
    numbers = []
    for key, column in columns.items():
        values = sorted(r[key] for r in sample if r[key] is not None)
        edges = [values[i * len(values) >> BITS] for i in range(1, 1 << BITS)] if values else []
        passed = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= column)) if edges else F.lit(0)
        numbers.append(F.coalesce(passed, F.lit(0)).cast("bigint"))
    named = df.select("*", *[n.alias(f"_range_{i}") for i, n in enumerate(numbers)])
    bits = [
        F.shiftleft(F.shiftright(f"_range_{i}", bit).bitwiseAND(F.lit(1)), bit * len(keys) + len(keys) - 1 - i)
        for bit in range(BITS) for i in range(len(keys))
    ]
    curve = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return named.withColumn("_curve", curve).repartitionByRange(files, "_curve", *keys).sortWithinPartitions(*keys).select(*df.columns)


def read_share(df: DataFrame, key: str) -> tuple[int, float]:
    """Number of ``df``'s files, and the mean share of them that a filter on one value of ``key`` reads.

    Files are told apart by the least and greatest value they hold, as Parquet statistics do.  Only
    one row for each distinct value and each file is compared.
    """
    files = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ranks = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("value")).distinct().withColumn("rank", F.row_number().over(Window.orderBy("value")))
    bounds = files.join(ranks.select(F.col("value").alias("low"), F.col("rank").alias("first")), "low", "left")
    bounds = bounds.join(ranks.select(F.col("value").alias("high"), F.col("rank").alias("last")), "high", "left")
    row = bounds.agg(F.count("*").alias("files"), F.sum(F.col("last") - F.col("first") + 1).alias("reads")).first()
    values = ranks.count()
    return row["files"], row["reads"] / (row["files"] * values) if values else 0.0
