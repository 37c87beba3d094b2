"""Bronze tables: raw envelopes, one row per landed file, plus load audit columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.session import as_utc, new_work_dir


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of a table stored under ``root``; filters and projections are pushed down."""
    return spark.read.parquet(table_path(root, name))


def stored_by_batch(bronze: DataFrame) -> DataFrame:
    """The same rows with one folder per load instant, for loads that take one batch after the other:
    each then reads its own batch instead of the whole table."""
    spark, path = bronze.sparkSession, new_work_dir(bronze.sparkSession, "bronze_by_batch")
    bronze.hint("rebalance", F.col("bronze_loaded_at")).write.partitionBy("bronze_loaded_at").parquet(path)
    return spark.read.schema(bronze.schema).parquet(path).select(*bronze.columns)


def max_of(df: DataFrame, column: str):
    """Greatest value of ``column`` as a Python scalar (None on an empty table).

    Computed with a partial/final aggregate, so only one value per task reaches the driver;
    the result is then used as a literal so later filters reach Parquet statistics.
    """
    return as_utc(df.agg(F.max(column).alias("m")).first()["m"])


def greatest(df: DataFrame, column: str) -> Column:
    """Greatest value of ``column`` as a subquery, for filters on ``df``: nothing runs before the result
    is asked for, and the value still reaches Parquet statistics.  NULL on an empty table."""
    return df.agg(F.max(column)).scalar()


def read_latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the most recent load batch (greatest ``bronze_loaded_at``), repeats kept."""
    return df.filter(F.col("bronze_loaded_at") == greatest(df, "bronze_loaded_at"))


def read_incremental(
    df: DataFrame, bookmark: _dt.datetime | None
) -> tuple[DataFrame, _dt.datetime | None]:
    """Rows loaded strictly after ``bookmark`` (all rows without one) and their greatest
    ``bronze_loaded_at`` (None when the batch is empty)."""
    batch = df if bookmark is None else df.filter(F.col("bronze_loaded_at") > F.lit(bookmark))
    return batch, max_of(batch, "bronze_loaded_at")
