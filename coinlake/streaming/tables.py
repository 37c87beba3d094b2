"""Silver and gold tables kept current from a bronze stream.

Each micro-batch is flattened, cleaned and deduplicated like a batch load.  Rows are stored with
their place in the load order, and a row is appended if its key is new or if it precedes the copy
stored so far; readers take the earliest copy of each key.  So the table equals one batch load of
everything, in whatever order rows arrive, and a replayed micro-batch appends nothing.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.operators.dedupe import LOAD_ORDER, earliest_per_key
from coinlake.plans import gold, silver
from coinlake.schemas import SILVER_COLUMNS
from coinlake.session import UTC, RunContext, as_utc
from coinlake.sources.tables import is_file, path_exists, write_counted
from coinlake.streaming.ingest import ANY_AGE

log = logging.getLogger(__name__)


def bronze_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a bronze table as they are committed.

    A table stored as a single file is streamed through its folder, filtered to its name.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run_for_batch() -> RunContext:
    return RunContext(run_ts=_dt.datetime.now(UTC))


def ordered_rows(table: str, batch: DataFrame, run: RunContext) -> DataFrame:
    """Silver rows of a bronze batch, one per key, with their place in the load order."""
    spec = silver.SPECS[table]
    kept = earliest_per_key(silver.clean_rows(spec, batch), spec.keys)
    return kept.withColumn("silver_processed_timestamp", F.lit(run.run_ts)).select(*spec.columns, *LOAD_ORDER)


def merge_earlier(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], time_key: str) -> int:
    """Append the rows whose key has no copy at ``path`` that is as early; returns their number.

    Only the part of the table within the rows' range of ``time_key`` is read.
    """
    rows = rows.sortWithinPartitions(time_key)
    if not path_exists(spark, path):
        return write_counted(rows, path, "errorifexists")
    low, high = rows.agg(F.min(time_key), F.max(time_key)).first()
    if low is None:
        return 0
    stored = spark.read.parquet(path).filter(F.col(time_key).between(F.lit(as_utc(low)), F.lit(as_utc(high))))
    held = stored.select(*[F.col(k).alias(f"held_{k}") for k in keys], F.struct(*LOAD_ORDER).alias("held"))
    same = [F.col(k) == F.col(f"held_{k}") for k in keys]
    return write_counted(rows.join(held, [*same, F.col("held") <= F.struct(*LOAD_ORDER)], "left_anti"), path, "append")


def read_current(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The streamed ``table`` as readers see it: the earliest copy of each key."""
    source = "global_stats" if table == "global_daily" else table
    if path_exists(spark, path):
        return earliest_per_key(spark.read.parquet(path), silver.SPECS[source].keys).drop(*LOAD_ORDER)
    empty = spark.createDataFrame([], SILVER_COLUMNS[source])
    return empty if source == table else gold.global_daily(empty, _run_for_batch())


def silver_sink(spark: SparkSession, table: str, target: str):
    """``foreachBatch`` function merging a bronze micro-batch into silver ``table``."""
    spec = silver.SPECS[table]

    def merge(batch: DataFrame, epoch_id: int) -> None:
        appended = merge_earlier(spark, ordered_rows(table, batch, _run_for_batch()), target, spec.keys, spec.time_key)
        log.info("%s batch %d: %d rows appended", table, epoch_id, appended)

    return merge


def start_silver_stream(
    spark: SparkSession,
    table: str,
    bronze: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep silver ``table`` at ``target`` current from the streaming ``bronze`` rows."""
    writer = bronze.writeStream.foreachBatch(silver_sink(spark, table, target)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def global_daily_sink(spark: SparkSession, stats_target: str, daily_target: str):
    """``foreachBatch`` function keeping global_stats and global_daily current."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        run = _run_for_batch()
        rows = ordered_rows("global_stats", batch, run)
        daily = gold.global_daily(rows, run).join(rows.select("stats_date", *LOAD_ORDER), "stats_date")
        for df, path in ((rows, stats_target), (daily, daily_target)):
            merge_earlier(spark, df, path, ["stats_date"], "stats_date")

    return merge


def start_global_daily_stream(
    spark: SparkSession, bronze: DataFrame, stats_target: str, daily_target: str, checkpoint: str
) -> StreamingQuery:
    """Keep global_stats and global_daily current from the streaming global bronze rows."""
    return (
        bronze.writeStream.foreachBatch(global_daily_sink(spark, stats_target, daily_target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
