"""Incremental loads: reruns, split batches, failed gates, replays after a stop, streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from coinlake.operators import quality
from coinlake.operators.dedupe import earliest_per_key
from coinlake.plans import jobs, silver
from coinlake.session import RunContext
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.sources.bronze import read_table
from coinlake.sources.tables import merge_new
from coinlake.streaming import tables as stream_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ROOT = "sf0.01"


def _values(df, drop=("silver_processed_timestamp", "gold_processed_timestamp")):
    return df.drop(*[c for c in drop if c in df.columns])


def test_rerun_inserts_nothing_and_bookmark_moves_once(spark, scratch_dir):
    root = data_dir(ROOT)
    work, first = jobs.run_silver_load(spark, root, "ohlc_history", scratch_dir)
    assert first.inserted_rows > 0 and first.bookmark_moved
    _, second = jobs.run_silver_load(spark, root, "ohlc_history", work)
    assert second.inserted_rows == 0 and not second.bookmark_moved
    store = BookmarkStore(spark, f"{work}/bookmarks")
    assert store.get("ohlc_raw") == first.batch_max_ts
    assert store.current().filter("source_table = 'ohlc_raw'").count() == 1


def test_split_batches_equal_one_load(spark):
    root = data_dir(ROOT)
    by_batches = jobs.market_snapshot_by_batches(spark, root)
    all_at_once = jobs.Lake(spark, root).silver("market_snapshot")
    assert_same_rows(_values(by_batches), _values(all_at_once).toPandas())


def test_failed_gate_writes_nothing(spark, scratch_dir):
    root = data_dir(ROOT)
    spec = silver.SPECS["market_snapshot"]
    store = BookmarkStore(spark, f"{scratch_dir}/bookmarks")
    with pytest.raises(quality.QualityGateError):
        silver.load_silver(spark, spec, read_table(spark, root, spec.source), f"{scratch_dir}/t", store,
                           RunContext(), max_drop_fraction=0.0)
    assert not store.exists()
    from coinlake.sources.tables import path_exists

    assert not path_exists(spark, f"{scratch_dir}/t")


def test_replay_after_stop_matches_clean_run(spark):
    root = data_dir(ROOT)
    replayed = jobs.resume_hourly_load(spark, root)
    clean = jobs.load_hourly_timeseries(spark, root)
    assert_same_rows(_values(replayed), _values(clean).toPandas())


def test_merge_never_updates(spark, scratch_dir):
    a = spark.createDataFrame([("x", 1, 1.0)], "k string, t int, v double")
    b = spark.createDataFrame([("x", 1, 9.0), ("y", 1, 2.0)], "k string, t int, v double")
    path = f"{scratch_dir}/m"
    assert merge_new(spark, a, path, ["k", "t"]).rows_inserted == 1
    stats = merge_new(spark, b, path, ["k", "t"])
    assert (stats.rows_before, stats.rows_inserted, stats.rows_after) == (1, 1, 2)
    assert {r["k"]: r["v"] for r in spark.read.parquet(path).collect()} == {"x": 1.0, "y": 2.0}


def test_merge_insert_new_counts(spark):
    row = jobs.merge_insert_new(spark, data_dir(ROOT)).first()
    assert row["rows_after"] == row["rows_before"] + row["rows_inserted"]
    total = jobs.Lake(spark, data_dir(ROOT)).silver("ohlc_history").count()
    assert row["rows_after"] == total


@pytest.mark.parametrize("table,newest_first", [("market_snapshot", False), ("market_snapshot", True), ("hourly_timeseries", True)])
def test_stream_equals_batch_whatever_the_order_and_boundaries(spark, scratch_dir, table, newest_first):
    """Bronze is streamed in files that hold part of a load each, in load order or against it."""
    root = data_dir(ROOT)
    spec = silver.SPECS[table]
    raw = read_table(spark, root, spec.source)
    loads = raw.repartitionByRange(8, "bronze_loaded_at", "ingestion_timestamp", "source_file_path")
    loads.write.parquet(f"{scratch_dir}/split")
    files = sorted(f.removeprefix("file:").replace("///", "/") for f in spark.read.parquet(f"{scratch_dir}/split").inputFiles())
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    for i, f in enumerate(reversed(files) if newest_first else files):
        shutil.copy(f, f"{staged}/part-{i:04d}.parquet")
        os.utime(f"{staged}/part-{i:04d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    expected = _values(jobs.Lake(spark, root).silver(table)).toPandas()
    stream = stream_tables.bronze_stream(spark, staged, raw.schema, max_files_per_trigger=1)
    for _ in range(2):  # a restart on the same checkpoint finds nothing new and changes nothing
        stream_tables.start_silver_stream(spark, table, stream, f"{scratch_dir}/table", f"{scratch_dir}/ck").awaitTermination()
        assert_same_rows(_values(stream_tables.read_current(spark, table, f"{scratch_dir}/table")), expected)


def test_streamed_rows_give_way_to_earlier_copies_only(spark, scratch_dir):
    rows = lambda *x: spark.createDataFrame(x, "k string, day int, v int, bronze_loaded_at int, ingest_ts int, source_file_path string, element_pos int")
    merge = lambda *x: stream_tables.merge_earlier(spark, rows(*x), f"{scratch_dir}/t", ["k", "day"], "day")
    assert merge(("a", 1, 10, 5, 1, "f", 0), ("b", 1, 20, 5, 1, "f", 1)) == 2
    assert merge(("a", 1, 11, 6, 1, "g", 0), ("b", 1, 21, 5, None, "f", 1)) == 1
    assert merge(("a", 1, 10, 5, 1, "f", 0), ("b", 2, 22, 9, 9, "h", 0)) == 1
    kept = earliest_per_key(spark.read.parquet(f"{scratch_dir}/t"), ["k", "day"])
    assert {(r.k, r.day): r.v for r in kept.collect()} == {("a", 1): 10, ("b", 1): 21, ("b", 2): 22}


def test_stream_global_daily_equals_batch(spark):
    root = data_dir(ROOT)
    streamed = jobs.stream_global_daily(spark, root)
    assert_same_rows(_values(streamed), _values(jobs.Lake(spark, root).global_daily()).toPandas())


def test_spike_alerts_equal_batch_spikes(spark):
    root = data_dir(ROOT)
    alerts = jobs.stream_volume_spike_alerts(spark, root)
    batch = jobs.Lake(spark, root).kpi_price_trends().filter("is_volume_spike").select(
        "coin_id", "hour_timestamp", "volume_usd", "avg_volume_7d", "spike_threshold")
    assert_same_rows(alerts, batch.toPandas())


def test_compaction_keeps_every_row(spark):
    root = data_dir(ROOT)
    out = jobs.compact_bronze_table(spark, root)
    raw = read_table(spark, root, "market_chart_raw")
    assert out.schema == raw.schema
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0


def test_landing_layout_round_trip(spark):
    from coinlake.schemas import envelope_schema

    root = data_dir(ROOT)
    written = jobs.write_landing_layout(spark, root)
    raw = read_table(spark, root, "ohlc_raw").filter("pipeline_run_id IS NOT NULL AND coin_id IS NOT NULL")
    rel = F.regexp_extract("source_file_path", r"/(ohlc/.*)$", 1)
    expected = raw.select(rel.alias("path")).distinct()
    assert written.select("path").exceptAll(expected).count() == 0
    assert expected.exceptAll(written.select("path")).count() == 0
    folder = written.inputFiles()[0].rsplit("/written/", 1)[0]
    back = spark.read.schema(envelope_schema("ohlc")).option("multiLine", "false").option("recursiveFileLookup", "true").json(
        folder.replace("file://", "").replace("file:", "") + "/landing")
    cols = ["ingestion_timestamp", "pipeline_run_id", "source_endpoint", "top_n_coins_config", "schema_version", "coin_id", "payload"]
    env = raw.dropDuplicates(["source_file_path"]).select(*cols)
    assert_same_rows(back.select(*cols), env.toPandas())
