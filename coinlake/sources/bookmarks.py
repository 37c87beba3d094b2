"""Load bookmarks: the last ``bronze_loaded_at`` moved to silver, per bronze table.

The store is an append-only Parquet table of ``(source_table, last_processed_ts,
updated_at)``.  Advancing a bookmark appends a row; the current bookmark of a source is its
row with the greatest ``updated_at``.  Appending instead of rewriting means a bookmark is
never lost half-written, and the table is never overwritten while being read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.session import as_utc
from coinlake.sources.tables import path_exists, single_row

SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("last_processed_ts", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def current(bookmarks: DataFrame) -> DataFrame:
    """One row per source: its latest stored bookmark; stored NULLs are ignored."""
    b = bookmarks.filter(F.col("last_processed_ts").isNotNull() & F.col("source_table").isNotNull())
    latest = F.max_by(F.struct("last_processed_ts", "updated_at"), F.struct("updated_at", "last_processed_ts"))
    return b.groupBy("source_table").agg(latest.alias("b")).select(
        "source_table", "b.last_processed_ts", "b.updated_at"
    )


def report(bookmarks: DataFrame | None, sources: list[str], spark: SparkSession) -> DataFrame:
    """Bookmark of each of ``sources``, NULL where none was stored (or the store is missing)."""
    names = spark.createDataFrame([(s,) for s in sources], "source_table string")
    if bookmarks is None:
        return names.withColumn("last_processed_ts", F.lit(None).cast("timestamp"))
    cur = current(bookmarks).select("source_table", "last_processed_ts")
    # Only the named sources are broadcast, whatever else the store holds.
    return names.join(F.broadcast(cur.filter(F.col("source_table").isin(sources))), "source_table", "left")


class BookmarkStore:
    """Bookmarks kept at ``path`` (a folder under the pipeline's shared root)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def seed(self, rows: DataFrame) -> None:
        """Start the store from existing bookmark rows (e.g. copied from another pipeline)."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMA.fields]).write.mode(
            "append"
        ).parquet(self.path)

    def current(self) -> DataFrame:
        return current(self.read())

    def get(self, source: str) -> _dt.datetime | None:
        """Current bookmark of ``source``, or None when it never had one."""
        row = self.current().filter(F.col("source_table") == source).first()
        return None if row is None else as_utc(row["last_processed_ts"])

    def advance(self, source: str, ts: _dt.datetime | None, run_ts: _dt.datetime) -> bool:
        """Move ``source`` to ``ts``; an empty batch (``ts`` None) changes nothing."""
        if ts is None:
            return False
        single_row(self.spark, SCHEMA, source, ts, run_ts).write.mode("append").parquet(self.path)
        return True
