"""Incremental gold refreshes equal full builds and touch only what new data affects."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinlake.operators.quality import MissingColumnsError
from coinlake.plans import jobs, refresh
from coinlake.schemas import GOLD_KEYS
from coinlake.session import UTC, RunContext
from tests.conftest import data_dir


def _rows(df, keys):
    """Rows by key, without the build time; sums in another order may differ in the last digits."""
    df = df.drop("gold_processed_timestamp")
    value = lambda x: float(f"{x:.9g}") if isinstance(x, float) else x
    out = {tuple(r[k] for k in keys): {c: value(r[c]) for c in df.columns} for r in df.collect()}
    assert len(out) == df.count()
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_turns_an_earlier_state_into_a_full_build(spark, folder, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "new_work_dir", lambda s, name, make=jobs.new_work_dir: made.append(make(s, name)) or made[-1])
    changes = jobs.refresh_changed_gold(spark, data_dir(folder)).collect()
    changes = {(r.table_name, r.coin_id, r.row_time): r.change for r in changes}
    cut = F.lit("2025-05-01").cast("timestamp")
    now = jobs.Lake(spark, data_dir(folder))

    class Earlier(jobs.Lake):
        def raw(self, name):
            return super().raw(name).filter(F.col("bronze_loaded_at") < cut)

    before = Earlier(spark, data_dir(folder))
    days = set()
    for name, keys in GOLD_KEYS.items():
        old, new = (_rows(getattr(lake, name)(), keys) for lake in (before, now))
        assert _rows(refresh.read_gold(spark, made[0], name), keys) == new
        coin, time, _ = jobs.GOLD_MEASURES[name]
        row_time = lambda k: dt.datetime.combine(k, dt.time()) if not isinstance(k, dt.datetime) else k
        key = lambda r: (name, r[coin] if coin else None, row_time(r[time]))
        inserted = {key(r) for k, r in new.items() if k not in old}
        updated = {key(r) for k, r in new.items() if k in old and r != old[k]}
        got = {c: {k for k, x in changes.items() if k[0] == name and x == c} for c in ("inserted", "updated")}
        assert got["inserted"] == inserted and updated <= got["updated"]
        if name == "daily_market_summary":
            days = {k[2] for k in inserted}
            assert got["updated"] == {key(r) for k, r in new.items() if k in old and key(r)[2] in days}
        elif name == "ohlc_enriched":
            assert got["updated"] == _near_new(new, inserted, key)
        else:
            assert got["updated"] == updated


def _near_new(new, inserted, key):
    """Known candles directly after a new one, or at most 30 days after one."""
    series, near = {}, set()
    for r in new.values():
        series.setdefault(r["coin_id"], []).append(key(r))
    for candles in series.values():
        last, previous = None, None
        for candle in sorted(candles):
            if candle not in inserted and (previous in inserted or last and candle[2] - last <= dt.timedelta(days=30)):
                near.add(candle)
            last = candle[2] if candle in inserted else last
            previous = candle
    return near


def test_rerun_writes_nothing_and_wrong_types_stop_it(spark, scratch_dir):
    jobs.load_all_silver(spark, data_dir("sf0.001"), scratch_dir)
    later = RunContext(run_ts=dt.datetime.now(UTC) + dt.timedelta(minutes=1))
    assert refresh.refresh_changed(spark, scratch_dir, later)
    again = refresh.refresh_changed(spark, scratch_dir, RunContext(run_ts=later.run_ts + dt.timedelta(minutes=1)))
    assert all(df.isEmpty() for df in again.values())
    stats = spark.read.parquet(f"{scratch_dir}/global_stats").withColumn("active_cryptos", F.col("active_cryptos").cast("bigint")).drop("stats_timestamp")
    stats.write.parquet(f"{scratch_dir}/broken/global_stats")
    for t in ("market_snapshot", "ohlc_history", "trending_coins"):
        spark.read.parquet(f"{scratch_dir}/{t}").write.parquet(f"{scratch_dir}/broken/{t}")
    with pytest.raises(MissingColumnsError, match=r"stats_timestamp \(timestamp\), active_cryptos \(int\)"):
        refresh.refresh_changed(spark, f"{scratch_dir}/broken", later)
