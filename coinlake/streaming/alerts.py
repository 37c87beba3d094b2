"""Volume-spike alerts maintained from the chart bronze stream.

Each micro-batch (1) merges its hourly points into hourly_timeseries, (2)
recomputes the trailing-mean spike rule only for the coins the batch touched, from the
earliest point it touched onwards, and (3) appends to an alert log the alerts that appeared
or changed and retractions for alerts that no longer hold (a late earlier point can move a
later point's trailing mean).  The log is append-only; the current alerts are each point's
latest log entry when it is active.  A replayed micro-batch recomputes the same entries, so
replays never change the current alerts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinlake.operators.series import volume_spikes
from coinlake.plans import silver
from coinlake.session import UTC, RunContext
from coinlake.sources.tables import path_exists
from coinlake.streaming.tables import merge_earlier, ordered_rows, read_current

LOG_DDL = (
    "coin_id string, hour_timestamp timestamp, volume_usd bigint, avg_volume_7d double, "
    "spike_threshold double, active boolean, epoch bigint"
)
ALERT_COLUMNS = ["coin_id", "hour_timestamp", "volume_usd", "avg_volume_7d", "spike_threshold"]


def current_alerts(log: DataFrame) -> DataFrame:
    """Active alerts: each point's latest log entry, when it is active."""
    latest = log.groupBy("coin_id", "hour_timestamp").agg(
        F.max_by(F.struct(*ALERT_COLUMNS[2:], "active"), "epoch").alias("l")
    )
    return latest.filter(F.col("l.active")).select(
        "coin_id", "hour_timestamp", *[F.col(f"l.{c}").alias(c) for c in ALERT_COLUMNS[2:]]
    )


def alert_sink(spark: SparkSession, hourly_target: str, log_path: str, lookback: int = 168, multiplier: float = 2.0):
    spec = silver.SPECS["hourly_timeseries"]

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = ordered_rows(spec.table, batch, RunContext(run_ts=_dt.datetime.now(UTC))).persist()
        try:
            merge_earlier(spark, rows, hourly_target, spec.keys, spec.time_key)
            if not rows.isEmpty():
                log_changes(rows.groupBy("coin_id").agg(F.min("hour_timestamp").alias("since")), epoch_id)
        finally:
            rows.unpersist()

    def log_changes(since: DataFrame, epoch_id: int) -> None:
        """Append what changed in the alerts of the coins in ``since``, from the time given there on."""
        points = read_current(spark, spec.table, hourly_target).select("coin_id", "hour_timestamp", "volume_usd")
        series = points.join(since, "coin_id").persist()  # the spike rule reads it twice
        spikes = volume_spikes(series, "coin_id", "hour_timestamp", "volume_usd", lookback, multiplier)
        fresh = spikes.filter((F.col("hour_timestamp") >= F.col("since")) & F.col("is_volume_spike")).select(*ALERT_COLUMNS).persist()
        if path_exists(spark, log_path):
            log = spark.read.parquet(log_path).filter(F.col("epoch") < epoch_id)
            held = current_alerts(log).join(since, "coin_id").filter(F.col("hour_timestamp") >= F.col("since")).drop("since")
        else:
            held = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(ALERT_COLUMNS, ["string", "timestamp", "bigint", "double", "double"])))
        keys = ["coin_id", "hour_timestamp"]
        changed = fresh.join(held, on=[*keys, *ALERT_COLUMNS[2:]], how="left_anti").withColumn("active", F.lit(True))
        gone = held.join(fresh.select(*keys), keys, "left_anti").withColumn("active", F.lit(False))
        out = changed.unionByName(gone).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        try:
            out.write.mode("append").parquet(log_path)
        finally:
            fresh.unpersist()
            series.unpersist()

    return process


def start_spike_alerts(
    spark: SparkSession, bronze: DataFrame, hourly_target: str, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain hourly_timeseries and its volume-spike alert log from the chart stream."""
    writer = bronze.writeStream.foreachBatch(alert_sink(spark, hourly_target, log_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current alerts from the log (empty when no alert was ever written)."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], LOG_DDL).select(*ALERT_COLUMNS)
    return current_alerts(spark.read.parquet(log_path))

