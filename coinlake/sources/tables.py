"""Parquet table writes: insert-only merges, full replacement, layout rewrites.

Parquet has no transactions, so every table has one writer, and a table is never
overwritten while it is being read: merges only append, and rewrites go to a new path.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.session import new_work_dir

log = logging.getLogger(__name__)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system, so any store works)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def any_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    fs, p = _fs_path(spark, pattern)
    return len(fs.globStatus(p) or []) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a table folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_counted(df: DataFrame, path: str, mode: str, name: str = "rows") -> int:
    """Write ``df`` and return how many rows were written, counted during the write itself."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(path)
    return int(obs.get["n"])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, for plans that read it several times."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def single_row(spark: SparkSession, schema: T.StructType | str, *values) -> DataFrame:
    """One row that Spark makes itself: a row handed over by Python needs a Python worker to be written,
    which takes longer than the write."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, values, strict=True)])


@dataclass(frozen=True)
class MergeStats:
    rows_before: int
    rows_inserted: int

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_inserted


def new_rows(df: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``target`` (keys compare with ``=``)."""
    return df.join(target.select(*keys), on=keys, how="left_anti")


def insert_new(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: list[str],
    key_range: tuple[str, object, object] | None = None,
) -> int:
    """Insert-only merge: append the rows of ``df`` whose key is not yet in the table at
    ``path``; existing rows never change.  Creates the table when it does not exist.  Returns
    the number of rows appended.

    Only the key columns of the target are scanned for the anti-join.  ``key_range =
    (column, low, high)`` bounds one key column of ``df``; the target scan is then limited to
    that range with literal filters, which Parquet statistics turn into skipped files, so a
    daily load does not read the whole history.  New rows are written sorted by that column
    to keep each file's range tight.  A replay of the same batch appends nothing, which
    makes a failed load safe to rerun.
    """
    if key_range is not None:
        df = df.sortWithinPartitions(key_range[0])
    if not path_exists(spark, path):
        return write_counted(df, path, "errorifexists")
    target = spark.read.parquet(path)
    if key_range is not None:
        col, low, high = key_range
        if low is None:
            return 0
        target = target.filter(F.col(col).between(F.lit(low), F.lit(high)))
    return write_counted(new_rows(df, target, keys), path, "append")


def merge_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> MergeStats:
    """``insert_new`` that also counts the rows the table had before."""
    before = spark.read.parquet(path).count() if path_exists(spark, path) else 0
    return MergeStats(before, insert_new(spark, df, path, keys))


def replace_table(df: DataFrame, path: str) -> int:
    """Replace data and schema of the table at ``path``; returns the row count written.

    ``df`` must not read ``path`` itself.
    """
    return write_counted(df, path, "overwrite")


def append_rows(df: DataFrame, path: str) -> int:
    """Append rows to a table, widening its schema when new columns appear (read it back with
    ``mergeSchema``)."""
    return write_counted(df, path, "append")


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose appends added columns over time; old rows read NULL there."""
    return spark.read.option("mergeSchema", "true").parquet(path)
