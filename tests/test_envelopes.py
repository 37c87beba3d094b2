"""History nested into landing envelopes loads back as the same history."""

from __future__ import annotations

import datetime as dt

from coinlake.plans import jobs, silver
from coinlake.session import UTC, RunContext
from coinlake.sources.envelopes import land_history, wrap_history
from coinlake.streaming.ingest import ingest_feed
from tests.conftest import data_dir


def test_landed_history_loads_back(spark, scratch_dir):
    lake = jobs.Lake(spark, data_dir("odd"))
    tables = {"ohlc": lake.stored_silver("ohlc_history"), "market_chart": lake.stored_silver("hourly_timeseries")}
    envelopes = wrap_history(*tables.values(), RunContext("refill", dt.datetime(2026, 1, 2, tzinfo=UTC)))
    envelopes.write.parquet(f"{scratch_dir}/envelopes")
    envelopes = spark.read.parquet(f"{scratch_dir}/envelopes")
    land_history(envelopes, f"{scratch_dir}/landing").write.parquet(f"{scratch_dir}/written")
    written = spark.read.parquet(f"{scratch_dir}/written").collect()
    assert len({r.path for r in written}) == len(written) == envelopes.count()
    assert sum(r.n_candles for r in written) == sum(t.count() for t in tables.values())

    for feed, stored in tables.items():
        bronze = f"{scratch_dir}/bronze/{feed}"
        ingest_feed(spark, f"{scratch_dir}/landing", feed, bronze, f"{scratch_dir}/checkpoint/{feed}", dt.datetime(2026, 1, 3, tzinfo=UTC))
        spec = next(s for s in silver.SPECS.values() if s.source == f"{feed}_raw")
        again = silver.silver_rows(spec, spark.read.parquet(bronze), RunContext())
        kept = [c for c in stored.columns if c not in ("pipeline_run_id", "silver_processed_timestamp")]
        before, after = ({tuple(r) for r in df.select(kept).collect()} for df in (stored, again))
        assert before == after and before


def test_missing_values_keep_their_place(spark):
    hourly = spark.sql("""select 'c' coin_id, timestamp_seconds(ts) hour_timestamp, 1.5D price_usd, cap market_cap_usd, 7L volume_usd
                          from values (3600, null), (0, 9L), (2678400, 8L) as t(ts, cap)""")
    candles = spark.sql("select 'c' coin_id, timestamp_seconds(0) ohlc_timestamp, 1D open_price, 1D high_price, 1D low_price, 1D close_price").limit(0)
    january, february = wrap_history(candles, hourly, RunContext()).orderBy("month").collect()
    assert january.chart.market_caps == [[0.0, 9.0], [3600000.0, None]] and january.chart.prices == [[0.0, 1.5], [3600000.0, 1.5]]
    assert str(february.month) == "1970-02-01" and january.candles is None
