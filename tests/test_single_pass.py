"""Costly steps run once, however often later steps read them.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from coinlake.plans import analytics, silver
from coinlake.sources import bronze as bronze_io
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.streaming import alerts

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(d) for d in range(30)]


@pytest.fixture
def market(spark):
    prices = [(c, d, 10.0 + (i * k) % 7) for k, c in enumerate("abc", 2) for i, d in enumerate(DAYS)]
    candles = spark.createDataFrame([(c, d, p + 1, p - 1, p) for c, d, p in prices], "coin_id string, day date, high_price double, low_price double, close_price double")
    ohlc = candles.selectExpr("coin_id", "day AS ohlc_date", "high_price", "low_price", "low_price AS open_price", "close_price")
    return candles, ohlc


def test_last_candle_is_found_once_for_each_payload(spark):
    row = ("/f", "2025-01-01T00:00:00Z", "run", "a", [["1", "1", "1", "1", "1"]], dt.datetime(2025, 1, 2))
    bronze = spark.createDataFrame([row], "source_file_path string, ingestion_timestamp string, pipeline_run_id string, coin_id string, payload array<array<string>>, bronze_loaded_at timestamp")
    plan = silver.ohlc_candidates(bronze)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_max" not in plan[:plan.index("Generate")]


def test_regimes_are_fitted_on_stored_profiles(market):
    files = analytics.coin_regimes(*market).inputFiles()
    assert files and all("/profiles-" in f for f in files)


def test_direction_model_is_fitted_on_stored_features(spark, market, scratch_dir):
    trends = spark.createDataFrame([("a", dt.datetime(2025, 1, 3), True)], "coin_id string, hour_timestamp timestamp, is_volume_spike boolean")
    trending = spark.createDataFrame([("b", DAYS[4], 1)], "coin_id string, trend_run_date date, trend_position int")
    files = analytics.next_day_direction(*market, trends, trending, f"{scratch_dir}/model").inputFiles()
    assert files and all("/features-" in f for f in files)


def test_clusters_compute_correlations_once(spark, scratch_dir):
    def pairs(batches):
        for batch in batches:
            with open(f"{scratch_dir}/calls", "a") as f:
                f.write("x")
            yield pa.RecordBatch.from_pydict({"coin_a": ["a", "b"], "coin_b": ["b", "c"], "correlation": [0.9, 0.1]})

    source = spark.range(1, numPartitions=1).mapInArrow(pairs, "coin_a string, coin_b string, correlation double")
    rows = sorted(tuple(r) for r in analytics.correlation_clusters(source).collect())
    assert rows == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    with open(f"{scratch_dir}/calls") as f:
        assert f.read() == "x"


def test_alerts_parse_a_batch_once(spark, scratch_dir):
    def counted(batches):
        for batch in batches:
            with open(f"{scratch_dir}/calls", "a") as f:
                f.write("x")
            yield batch

    points = [[str(1735689600000 + i * 3600000), str(v)] for i, v in enumerate([10, 10, 100])]
    row = ("/f", "2025-01-01T00:00:00Z", "run", "a", (points, points, points), dt.datetime(2025, 1, 2))
    lists = ", ".join(f"{x}: array<array<string>>" for x in ("prices", "market_caps", "total_volumes"))
    schema = f"source_file_path string, ingestion_timestamp string, pipeline_run_id string, coin_id string, payload struct<{lists}>, bronze_loaded_at timestamp"
    batch = spark.createDataFrame([row], schema).coalesce(1).mapInArrow(counted, schema)
    alerts.alert_sink(spark, f"{scratch_dir}/hourly", f"{scratch_dir}/log")(batch, 0)
    assert [(r.coin_id, r.volume_usd, r.avg_volume_7d) for r in alerts.read_alerts(spark, f"{scratch_dir}/log").collect()] == [("a", 100, 40.0)]
    with open(f"{scratch_dir}/calls") as f:
        assert f.read() == "x"


def test_a_load_reads_only_its_own_batch(spark):
    rows = [(f"/f{i}", dt.datetime(2025, 1, 1 + i // 2, 2, 13, 48, 850783)) for i in range(6)]
    bronze = spark.createDataFrame(rows, "source_file_path string, bronze_loaded_at timestamp")
    stored = bronze_io.stored_by_batch(bronze)
    assert stored.schema == bronze.schema and sorted(map(tuple, stored.collect())) == rows
    second = stored.filter(stored.bronze_loaded_at == rows[2][1])
    scan = second._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bronze_loaded_at" in scan and "Filter (" not in scan
    assert second.count() == 2


def test_a_bookmark_moves_without_python_workers(spark, scratch_dir, monkeypatch):
    store = BookmarkStore(spark, f"{scratch_dir}/bookmarks")
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: pytest.fail("a row came from Python"))
    at = dt.datetime(2025, 1, 2, 2, 13, 48, 850783, tzinfo=dt.timezone.utc)
    assert store.advance("ohlc_raw", at, at) and store.get("ohlc_raw") == at


def test_rules_do_not_parse_fields_again(spark):
    lists = ", ".join(f"{x}: array<array<string>>" for x in ("prices", "market_caps", "total_volumes"))
    schema = f"source_file_path string, ingestion_timestamp string, pipeline_run_id string, coin_id string, payload struct<{lists}>, bronze_loaded_at timestamp"
    points = [["1735689600000", "1"], ["1735693200000", "-1"], ["1735696800000", "x"]]
    bronze = spark.createDataFrame([("/f", "2025-01-01T00:00:00Z", "run", "a", (points, points, points), dt.datetime(2025, 1, 2))], schema)
    clean = silver.clean_rows(silver.SPECS["hourly_timeseries"], bronze)
    plan = clean._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "RLIKE" in line]
    # The run's time is read once for each envelope, so below the step that unfolds the lists.
    assert "ingestion_timestamp" not in "".join(plan[:max(i for i, line in enumerate(plan) if "Generate" in line)])
    assert [(r.element_pos, r.price_usd) for r in clean.collect()] == [(0, 1.0)]
