"""Landing files become bronze rows once each, whatever their age, name or content."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from coinlake.plans import backfill, jobs, pipeline
from coinlake.plans.reports import BronzeValidationError, validate_bronze
from coinlake.schemas import BRONZE_TABLE, FEEDS, bronze_schema
from coinlake.session import UTC
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.sources.tables import read_evolving
from coinlake.streaming import growing, ingest
from tests.conftest import data_dir

# A made-up envelope; the texts of its numbers are to be kept as written.
ENVELOPE = (
    '{"ingestion_timestamp": "2025-01-02T00:00:00+00:00", "pipeline_run_id": "r1", "source_endpoint": "ohlc", '
    '"coin_id": "c", "payload": [[1735776000000, 1.50, 2e+3, NaN, "x"]]}'
)


def _land(root, name, body, age_days=0):
    path = os.path.join(root, "ohlc", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(body)
    then = time.time() - 86400 * age_days
    os.utime(path, (then, then))
    return path


def _drain(spark, root, work, day):
    ingest.ingest_feed(spark, root, "ohlc", f"{work}/bronze", f"{work}/checkpoint", dt.datetime(2025, 1, day, tzinfo=UTC))
    return {r.source_file_path: r for r in spark.read.parquet(f"{work}/bronze").collect()}


def test_every_file_is_one_row_and_late_files_are_taken(spark, scratch_dir):
    root, work = f"{scratch_dir}/landing zone", f"{scratch_dir}/work"
    good = _land(root, "2025/a b+c%20.json", ENVELOPE)
    odd = [_land(root, f"{i}.json", body) for i, body in enumerate([ENVELOPE + " junk", f"[{ENVELOPE}, {ENVELOPE}]", ENVELOPE[:40], "  \n", f"{ENVELOPE}\n{ENVELOPE}", ENVELOPE + "]", ENVELOPE + "}"])]
    _land(root, "empty.json", "")
    _land(root, "a.json.tmp", ENVELOPE)
    rows = _drain(spark, root, work, 3)
    assert set(rows) == {good, *odd}
    assert rows[good].source_file_name == "a b+c%20.json" and rows[good].coin_id == "c"
    assert rows[good].payload == [["1735776000000", "1.50", "2e+3", "NaN", "x"]]
    assert [(rows[x].payload, rows[x].coin_id, rows[x].pipeline_run_id) for x in odd] == [(None, None, None)] * len(odd)
    assert all(r.bronze_loaded_at for r in rows.values())

    late = _land(root, "late.json", json.dumps({"coin_id": "d"}), age_days=30)
    again = _drain(spark, root, work, 4)
    assert set(again) == {*rows, late}
    assert spark.read.parquet(f"{work}/bronze").count() == len(again) == len(_drain(spark, root, work, 5))


@pytest.mark.parametrize("value", ["1.2.3", "01", "1-2", "'x'", "Infinity", "+1", ".5", "1.", "-", "1 2", "nan", "{5: 1}", "[1,]", '"\t"'])
def test_invalid_values_make_a_file_unreadable(spark, scratch_dir, value):
    _land(scratch_dir, "a.json", '{"coin_id": "c", "payload": [[1, %s]]}' % value)
    _land(scratch_dir, "b.json", '{"coin_id": "c", "payload": [[-0.5e+3 , NaN], [true, null]], "1": {"x": [1e5]}}')
    rows = {r.source_file_name: (r.coin_id, r.payload) for r in _drain(spark, scratch_dir, f"{scratch_dir}/work", 3).values()}
    assert rows == {"a.json": (None, None), "b.json": ("c", [["-0.5e+3", "NaN"], ["true", None]])}


def test_files_of_several_roots_reach_one_table(spark, scratch_dir):
    roots = [f"{scratch_dir}/{name}" for name in ("zone a", "zone+b", "c", "empty")]
    files = {_land(root, "a.json", ENVELOPE) for root in roots[:3]}
    assert set(_drain(spark, roots, f"{scratch_dir}/work", 3)) == files
    assert {r.file_path for r in ingest.scan_landing(spark, roots).collect()} == files
    for odd in (["/a", "hdfs://host/b"], ["/a", "/b*"]):
        with pytest.raises(ValueError):
            ingest.feed_path(odd, "ohlc")


def _grow(spark, root, work, day):
    growing.ingest_growing(spark, [root], "ohlc", f"{work}/bronze", f"{work}/checkpoint", dt.datetime(2025, 1, day, tzinfo=UTC))
    return {r.source_file_name: r for r in read_evolving(spark, f"{work}/bronze").collect()}


def test_new_fields_widen_the_table_at_any_depth(spark, scratch_dir):
    root, work = f"{scratch_dir}/root", f"{scratch_dir}/work"
    growing.ingest_growing(spark, [root], "ohlc", f"{work}/bronze", f"{work}/checkpoint", dt.datetime(2025, 1, 1, tzinfo=UTC))
    _land(root, "a.json", '{"id": 1.50, "later": null, "list": [{"x": 1}], "source_file_name": "mine"}')
    _land(root, "bad.json", "{")
    assert _grow(spark, root, work, 2)["a.json"].id == "1.50"
    _land(root, "b.json", '{"list": [{"y": {"z": [2]}}, {"x": ""}], "id": {"k": 1}, "later": {"w": true}}')
    rows = _grow(spark, root, work, 3)
    assert len(rows) == len(_grow(spark, root, work, 4)) == 3
    assert (rows["a.json"].later, rows["a.json"].list[0].asDict(True)) == (None, {"x": "1", "y": None})
    assert (rows["b.json"].id, rows["b.json"].later.w) == ('{"k": "1"}', "true")
    assert rows["bad.json"].id is None and rows["bad.json"].bronze_loaded_at
    report = {r.source_file_path[-6:]: (r.load_no, r.filled_fields) for r in growing.field_report(read_evolving(spark, f"{work}/bronze")).collect()}
    assert report == {"a.json": (1, ["id", "list.x"]), "d.json": (1, []), "b.json": (2, ["id", "later.w", "list.x", "list.y.z"])}


def test_a_load_that_stopped_half_way_repeats_no_file(spark, scratch_dir):
    files = spark.createDataFrame([(f'{{"n": {i}}}', f"/{i}.json", f"{i}.json") for i in range(4)], "value string, file_path string, file_name string")
    day, table = dt.datetime(2025, 1, 1, tzinfo=UTC), f"{scratch_dir}/bronze"
    growing.append_widening(files.limit(2), table, f"{scratch_dir}/1", day)
    growing.append_widening(files, table, f"{scratch_dir}/2", day, again=True)
    assert sorted(r.n for r in read_evolving(spark, table).collect()) == ["0", "1", "2", "3"]


def _readable(body):
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_takes_what_bronze_lacks(spark, folder):
    path = data_dir(folder)
    have = {(f, r[0]) for f in FEEDS for r in spark.read.parquet(f"{path}/{BRONZE_TABLE[f]}.parquet").select("source_file_path").collect()}
    want = {}
    for r in spark.read.parquet(f"{path}/landing_files.parquet").collect():
        feed = next((x for x in r.file_path.split("/")[:-1] if x in FEEDS), None)
        if feed and r.file_path.endswith(".json") and r.body and (feed, r.file_path) not in have:
            d = json.loads(r.body) if _readable(r.body) else {}
            payload = d.get("payload")
            items = payload if feed in ("coins_markets", "ohlc") else (payload or {}).get({"market_chart": "prices", "trending": "coins"}.get(feed))
            want[r.file_path] = (feed, r.file_path.split("/")[-1], bool(d), d.get("pipeline_run_id"), d.get("ingestion_timestamp"), d.get("coin_id"), None if items is None else len(items))
    out = {r.source_file_path: (r.feed, r.source_file_name, r.readable, r.pipeline_run_id, r.ingestion_timestamp, r.coin_id, r["items"]) for r in jobs.backfill_bronze(spark, path).collect()}
    assert out == want


def test_backfill_fills_tables_and_quarantine_once(spark, scratch_dir):
    rows = [("/z/ohlc/a.json", ENVELOPE), ("/z/global/b.json", "{"), ("/z/trending/c.json", ""), ("/z/other/d.json", "{}"), ("/z/trending/e.json", "{}")]
    files = spark.createDataFrame(rows, "file_path string, body string")
    for day in (1, 2):
        bronze = pipeline.bronze_tables(spark, None, scratch_dir)
        taken = backfill.backfill_bronze(files, bronze, scratch_dir, dt.datetime(2025, 1, day, tzinfo=UTC))
        assert taken.count() == (3 if day == 1 else 0)
    bronze = pipeline.bronze_tables(spark, None, scratch_dir)
    assert {n: df.count() for n, df in bronze.items() if df.count()} == {"ohlc_raw": 1, "trending_raw": 1}
    assert bronze["ohlc_raw"].schema == bronze_schema("ohlc") and bronze["ohlc_raw"].first().payload[0][1] == "1.50"
    held = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert [(r.source_file_path, r.body) for r in held] == [("/z/global/b.json", "{")]


def test_validation_names_every_failing_table(spark):
    tables = {BRONZE_TABLE[feed]: spark.createDataFrame([], bronze_schema(feed)) for feed in FEEDS}
    with pytest.raises(BronzeValidationError) as error:
        validate_bronze(spark, tables, raise_on_fail=True)
    assert all(BRONZE_TABLE[feed] in str(error.value) for feed in FEEDS)


def test_bookmarks_keep_their_instant_in_another_time_zone(spark, scratch_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        store = BookmarkStore(spark, f"{scratch_dir}/bookmarks")
        for hour in (5, 6):  # the hour that New York's clocks repeat
            at = dt.datetime(2025, 11, 2, hour, 30, tzinfo=UTC)
            store.advance("ohlc_raw", at, at)
            assert store.get("ohlc_raw") == at
    finally:
        monkeypatch.undo()
        time.tzset()
