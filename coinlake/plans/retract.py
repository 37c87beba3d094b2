"""Withdrawal of a faulty poller run from a lake.

Silver tables keep the earliest copy of each key, so a run with wrong figures stays in them for good.
A withdrawal puts the copy of the next run in its place, or removes the row if no other run has it.
Bronze rows are never deleted: the run's id goes on the lake's list of withdrawn runs, and loads that
read bronze through ``accepted`` leave its rows out from then on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.operators.dedupe import LOAD_ORDER
from coinlake.plans import gold, silver
from coinlake.session import RunContext, new_work_dir, prepare
from coinlake.sources.tables import append_rows, path_exists
from coinlake.sources.versions import publish, read_current

LIST = "withdrawn_runs"
MEASURES = {
    "market_snapshot": "current_price_usd", "ohlc_history": "close_price", "hourly_timeseries": "price_usd",
    "trending_coins": "coin_price", "global_stats": "total_market_cap_usd",
}


def withdrawn_runs(spark: SparkSession, lake: str, finished: bool = False) -> set[str]:
    """Ids of the runs withdrawn from ``lake``; only those whose withdrawal came to its end if ``finished``."""
    if not path_exists(spark, f"{lake}/{LIST}"):
        return set()
    runs = spark.read.parquet(f"{lake}/{LIST}")  # two rows for each withdrawal
    return {r.run_id for r in (runs.filter("finished") if finished else runs).collect()}


def accepted(bronze: DataFrame, lake: str, but: str | None = None) -> DataFrame:
    """Bronze rows without those of withdrawn runs, ``but`` excepted; rows without a run id stay."""
    runs = sorted(withdrawn_runs(bronze.sparkSession, lake) - {but})
    return bronze.filter(F.col("pipeline_run_id").isNull() | ~F.col("pipeline_run_id").isin(runs)) if runs else bronze


def superseded_rows(spec: silver.SilverSpec, bronze: DataFrame, run_id: str, run: RunContext) -> DataFrame:
    """Keys whose silver row comes from ``run_id``, with that row (``old``) and the one that other runs give
    (``new``, NULL if none does).  Only keys that the run reported are shuffled."""
    faulty = F.col("pipeline_run_id").eqNullSafe(F.lit(run_id))
    reported = silver.clean_rows(spec, bronze.filter(faulty)).select(*spec.keys).distinct()
    copies = silver.clean_rows(spec, bronze).withColumn("silver_processed_timestamp", F.lit(run.run_ts)).join(reported, spec.keys, "left_semi")
    row, order = F.struct(*spec.columns), F.struct(*LOAD_ORDER)
    kept = copies.groupBy(*spec.keys).agg(
        F.min_by(row, order).alias("old"), F.min_by(faulty, order).alias("was_faulty"), F.min_by(row, F.when(~faulty, order)).alias("new")
    )
    return kept.filter("was_faulty").drop("was_faulty")


def _rebuild_gold(spark: SparkSession, lake: str, run: RunContext) -> None:
    """Build the gold history tables that the lake has from its silver tables as they are now."""
    stored = lambda table: read_current(spark, f"{lake}/{table}")
    builds = {
        "daily_market_summary": lambda: gold.daily_market_summary(stored("market_snapshot"), run),
        "ohlc_enriched": lambda: gold.ohlc_enriched(stored("ohlc_history"), run),
        "trending_enriched": lambda: gold.trending_enriched(stored("trending_coins"), stored("market_snapshot"), run),
        "global_daily": lambda: gold.global_daily(stored("global_stats"), run),
    }
    for name, build in builds.items():
        path = f"{lake}/gold/{name}"
        if not path_exists(spark, path):
            continue
        df = build()
        if path_exists(spark, f"{path}_updates"):
            publish(df.limit(0), f"{path}_updates")  # they recomputed rows of the table that is replaced
        publish(df, path)


def retract_run(spark: SparkSession, lake: str, bronze: dict[str, DataFrame], run_id: str, run: RunContext) -> DataFrame:
    """Withdraw ``run_id`` from the silver and gold tables under ``lake``; returns the silver rows it changed.

    ``bronze`` holds the whole bronze tables by name.  A silver table that the run touched and the gold
    tables are rewritten, and readers switch to them once they are complete.  The run is listed before
    anything changes, so no load brings it back; a withdrawal that stopped half-way is simply called
    again, and one that ended changes nothing when repeated.
    """
    prepare(spark)
    done = run_id in withdrawn_runs(spark, lake, finished=True)
    listed = lambda finished: append_rows(
        spark.createDataFrame([(run_id, run.run_ts, finished)], "run_id string, at timestamp, finished boolean").coalesce(1), f"{lake}/{LIST}"
    )
    if not done:
        listed(False)
    work, parts = new_work_dir(spark, "retract_run"), []
    for table, spec in silver.SPECS.items():
        found = superseded_rows(spec, accepted(bronze[spec.source], lake, but=run_id), run_id, run)
        (found.limit(0) if done else found).write.parquet(f"{work}/{table}")
        changes = spark.read.parquet(f"{work}/{table}")
        if path_exists(spark, f"{lake}/{table}") and not changes.isEmpty():
            stored = read_current(spark, f"{lake}/{table}")
            others = stored.join(changes.select(*spec.keys), spec.keys, "left_anti").select(*spec.columns)
            publish(others.unionByName(changes.filter("new is not null").select("new.*")), f"{lake}/{table}")
        coin = F.col("coin_id") if "coin_id" in spec.keys else F.lit(None).cast("string")
        value = MEASURES[table]
        parts.append(changes.select(
            F.lit(table).alias("table_name"), coin.alias("coin_id"), F.col(spec.time_key).cast("timestamp").alias("row_time"),
            F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("action"),
            F.col(f"old.{value}").alias("old_value"), F.col(f"new.{value}").alias("new_value"),
        ))
    if not done:
        _rebuild_gold(spark, lake, run)
        listed(True)
    return reduce(DataFrame.unionByName, parts)
