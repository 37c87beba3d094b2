"""Tables that are replaced or rewritten as a whole, their clustering, and the gold run log."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from coinlake.plans import jobs, pipeline
from coinlake.sources import clustering, versions
from tests.conftest import data_dir


def test_readers_keep_the_old_content_until_the_new_one_is_complete(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.range(5).write.parquet(path)
    assert versions.read_current(spark, path).count() == 5
    versions.publish(versions.read_current(spark, path).withColumn("x", F.lit(1)), path)
    assert versions.read_current(spark, path).columns == ["id", "x"]
    with pytest.raises(Exception):
        versions.publish(spark.range(9).select(F.raise_error("made-up failure")), path)
    assert versions.read_current(spark, path).count() == 5
    versions.publish(spark.range(2), path)
    assert versions.read_current(spark, path).count() == 2


def test_small_files_are_compacted_and_rows_stay(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for i in range(3):
        spark.range(i, i + 1).write.mode("append").parquet(path)
    assert versions.compact(spark, path, ["id"]) == 3
    assert versions.data_files(spark, versions.folder_of(spark, path))[0] == 1
    assert versions.compact(spark, path, ["id"]) is None
    assert [r.id for r in versions.read_current(spark, path).collect()] == [0, 1, 2]


def test_a_filter_on_either_key_skips_most_files(spark, scratch_dir):
    # A third of the rows belong to one coin; some have no coin.
    coin = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 101 == 0, None).otherwise(F.concat(F.lit("é"), F.col("id") % 97))
    rows = spark.range(40_000).select(coin.alias("coin"), F.timestamp_seconds((F.col("id") * 7919) % 40_000 * 3600).alias("at"), "id")
    for name, df in {"sorted": rows.repartitionByRange(64, "coin", "at"), "boxes": clustering.interleaved(rows, ["coin", "at"], 64)}.items():
        df.write.parquet(f"{scratch_dir}/{name}")
    shares = {n: [clustering.read_share(spark.read.parquet(f"{scratch_dir}/{n}"), k) for k in ("coin", "at")] for n in ("sorted", "boxes")}
    assert all(files > 40 and share < 0.25 for files, share in shares["boxes"])
    assert shares["sorted"][1][1] > 2 * shares["boxes"][1][1]
    assert Counter(r.id for r in spark.read.parquet(f"{scratch_dir}/boxes").select("id").collect()) == Counter(range(40_000))


def test_empty_and_single_valued_tables_can_be_clustered(spark):
    for df in (spark.range(0), spark.range(9).select(F.lit(1).alias("id"))):
        assert clustering.interleaved(df, ["id"], 4).count() == df.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clustered_silver_tables_keep_to_their_limits(spark, folder):
    out = jobs.cluster_silver_tables(spark, data_dir(folder)).collect()
    assert {(r.table_name, r.key_column) for r in out} == {(t, k) for t, keys in jobs.CLUSTER_KEYS.items() for k in keys}
    for r in out:
        assert r.row_count == jobs.Lake(spark, data_dir(folder)).silver(r.table_name).count()
        assert r.row_count < 10_000 or r.file_count >= 16 and r.read_share <= 0.5
    assert any(r.row_count >= 10_000 for r in out)


def test_gold_run_log_adds_up(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(jobs, "new_work_dir", lambda s, name: f"{scratch_dir}/lake")
    log = {(r.run_no, r.table_name): r for r in jobs.gold_run_log(spark, data_dir("sf0.01")).collect()}
    lake = jobs.Lake(spark, data_dir("sf0.01"))
    tables = ["daily_market_summary", "ohlc_enriched", "trending_enriched", "global_daily"]
    kpis = ["kpi_market_overview", "kpi_gainers_losers", "kpi_volatility", "kpi_trending_widget", "kpi_price_trends"]
    assert set(log) == {(n, t) for n in (1, 2) for t in tables + kpis}
    for (run, name), r in log.items():
        assert r.rows_before == (0 if run == 1 else log[1, name].rows_after)
        assert r.rows_after == r.rows_inserted + (r.rows_before if name in tables else 0)
        stored = versions.read_current(spark, f"{scratch_dir}/lake/{'gold' if name in tables else 'kpi'}/{name}").count()
        assert run == 1 or r.rows_after == stored
    for name in tables:
        assert log[2, name].rows_transformed == log[2, name].rows_after == getattr(lake, name)().count()


def test_a_failed_log_write_does_not_stop_a_refresh(spark, scratch_dir, monkeypatch):
    jobs.load_all_silver(spark, data_dir("sf0.001"), scratch_dir)
    monkeypatch.setattr(pipeline, "append_rows", lambda *a: 1 / 0)
    summary = pipeline.refresh_gold(spark, scratch_dir, jobs.RunContext())
    assert len(summary) == 9 and all(after for *_, after in summary)
