"""Physical plan checks: the shapes the jobs rely on to scale."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinlake.operators.quality import MissingColumnsError
from coinlake.plans import analytics, gold, jobs, silver
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python(spark):
    lake = jobs.Lake(spark, data_dir("sf0.01"))
    for table in silver.SPECS:
        p = plan(lake.silver(table))
        assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p


def test_chart_alignment_needs_no_join(spark):
    lake = jobs.Lake(spark, data_dir("sf0.01"))
    p = plan(silver.chart_candidates(lake.raw("market_chart_raw")))
    assert "Join" not in p and "Exchange" not in p


def test_dedup_limits_before_the_shuffle(spark):
    p = plan(jobs.Lake(spark, data_dir("sf0.01")).silver("ohlc_history"))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert p.index("Final") < p.index("Exchange") < p.rindex("Partial")


def test_bookmark_filter_reaches_parquet(spark):
    raw = jobs.Lake(spark, data_dir("sf0.01")).raw("ohlc_raw")
    batch = raw.filter(F.col("bronze_loaded_at") > F.lit(dt.datetime(2025, 5, 1)))
    p = plan(silver.ohlc_candidates(batch))
    assert "PushedFilters: [IsNotNull(bronze_loaded_at), GreaterThan(bronze_loaded_at" in p
    assert "source_file_name" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_interval_matches_are_equi_joins(spark):
    lake = jobs.Lake(spark, data_dir("sf0.01"))
    for df in (
        analytics.price_cross_check(lake.silver("market_snapshot"), lake.silver("hourly_timeseries")),
        analytics.candle_hourly_consistency(lake.silver("ohlc_history"), lake.silver("hourly_timeseries")),
    ):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_rolling_windows_share_one_exchange(spark):
    p = plan(jobs.Lake(spark, data_dir("sf0.01")).ohlc_enriched())
    # One exchange for the dedup (coin_id, ohlc_timestamp) and one for the per-coin windows.
    assert p.count("Exchange hashpartitioning") <= 2


def test_kpi_plans_start_no_job(spark):
    summary = jobs.Lake(spark, data_dir("sf0.01")).daily_market_summary()
    spark.sparkContext.setJobGroup("kpi plans", "building them runs nothing")
    gold.kpi_gainers_losers(summary)
    gold.kpi_market_overview(summary)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("kpi plans")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_silver_columns_of_another_type_fail_before_a_run(spark):
    rows = jobs.Lake(spark, data_dir("sf0.01")).silver("global_stats")
    for wrong in (rows.drop("active_cryptos"), rows.withColumn("active_cryptos", F.lit("many"))):
        with pytest.raises(MissingColumnsError):
            silver.conform(wrong, "global_stats")
