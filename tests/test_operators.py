"""Gates, column checks, typing, mover flags, shares and the spike rule on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinlake.functions.parsing import epoch_ms_to_ts, epoch_s_to_ts, iso_ts, number, to_long
from coinlake.operators import quality, series
from coinlake.plans import gold
from coinlake.session import RunContext

SNAPSHOT = (
    "snapshot_date date, coin_id string, name string, symbol string, current_price_usd double, "
    "market_cap_usd bigint, market_cap_rank int, total_volume_24h_usd bigint, high_24h_usd double, "
    "low_24h_usd double, price_change_pct_24h double, ath_usd double, circulating_supply double, total_supply double"
)


@pytest.mark.parametrize(("parsed", "kept", "limit", "fails"), [
    (0, 0, 0.0, False), (7, 7, 0.0, False), (8, 6, 0.25, False), (8, 5, 0.25, True), (3, 0, 0.99, True), (3, 0, 1.0, False),
])
def test_gate_fails_only_above_its_limit(parsed, kept, limit, fails):
    result = quality.GateResult("feed", parsed, kept)
    if fails:
        with pytest.raises(quality.QualityGateError, match="feed"):
            quality.check_drop_rate(result, limit)
    else:
        quality.check_drop_rate(result, limit)


def test_missing_columns_are_all_named_and_match_by_exact_case(spark):
    df = spark.range(1).select(F.col("id").alias("Ticker"), F.lit(2).alias("depth"))
    assert quality.missing_columns(df, ["depth", "ticker", "spread"]) == ["ticker", "spread"]
    with pytest.raises(quality.MissingColumnsError, match="spread"):
        quality.require_columns(df, ["depth", "spread"], "book")


def test_number_literals(spark):
    # Made-up leaf texts: finite literals, junk, infinities and overflow.
    cases = {"7e-3": 0.007, "-12.50": -12.5, ".25": 0.25, "9.": 9.0, "+4": 4.0, "NaN": None, "-Infinity": None, "n/a": None, "": None, "3 ": None, "1e999": None}
    rows = spark.createDataFrame([(x,) for x in cases], "s string").select("s", number("s").alias("n")).collect()
    assert {r.s: r.n for r in rows} == cases
    longs = spark.createDataFrame([("-0.9",), ("88.8",), ("1e19",)], "s string").select(to_long("s")).collect()
    assert [r[0] for r in longs] == [0, 88, None]


def test_times_out_of_range_or_without_a_date_are_null(spark):
    # 1743465600000000000 is a made-up slip of nanoseconds for milliseconds.
    ms = ["86399999", "1743465600000000000", "-99999999999999999", "x", None]
    got = spark.createDataFrame([(x,) for x in ms], "s string").select(F.unix_seconds(epoch_ms_to_ts("s")), F.unix_seconds(epoch_s_to_ts("s"))).collect()
    assert [r[0] for r in got] == [86399, None, None, None, None]
    assert [r[1] for r in got] == [86399999, None, None, None, None]
    iso = ["12:30", "T12:30:00Z", "2024-02-30", "2024-02-29T23:59:59+01:00", " 2024-03-01"]
    got = spark.createDataFrame([(x,) for x in iso], "s string").select(F.unix_seconds(iso_ts("s"))).collect()
    assert [r[0] for r in got] == [None, None, None, 1709247599, 1709251200]


def test_daily_summary_measures(spark):
    day = dt.date(2023, 11, 5)
    # Coin, cap, change, price, all-time high, circulating and total supply; two days to tell apart.
    coins = [("ash", 600, -2.0, 3.0, 4.0, 10.0, 40.0), ("birch", 150, None, 5.0, 5.0, 9.0, 0.0), ("cedar", None, 7.5, 1.0, None, 2.0, None), ("elm", 250, 0.0, 2.0, 8.0, None, 6.0)]
    rows = [(day, c, c.title(), c[:2], price, cap, i, 5, 9.0, 1.5, change, ath, circ, total) for i, (c, cap, change, price, ath, circ, total) in enumerate(coins)]
    rows.append((day + dt.timedelta(days=1), "ash", "Ash", "as", 3.0, 10, 1, 5, 4.0, 2.0, 1.0, 4.0, 1.0, 1.0))
    out = gold.daily_market_summary(spark.createDataFrame(rows, SNAPSHOT), RunContext()).collect()
    by = {r.coin_id: r for r in out if r.summary_date == day}
    assert [by[c].mkt_cap_share_pct for c in ("ash", "birch", "cedar", "elm")] == [60.0, 15.0, None, 25.0]
    assert next(r for r in out if r.summary_date > day).mkt_cap_share_pct == 100.0
    assert by["ash"].price_to_ath_pct == pytest.approx(-25) and by["cedar"].price_to_ath_pct is None
    assert by["ash"].supply_utilisation_pct == pytest.approx(25) and by["cedar"].supply_utilisation_pct is None
    assert by["elm"].price_range_24h_usd == 7.5


def test_mover_flags_break_ties_by_coin_and_rank_nulls_last_for_gainers(spark):
    changes = {"fig": -4.0, "kiwi": None, "lime": 3.0, "pear": 3.0, "plum": 3.0}
    df = spark.createDataFrame([(dt.date(2023, 7, 1), c, v) for c, v in changes.items()], "d date, coin_id string, chg double")
    flags = df.select("coin_id", series.flag_top_n("chg", "d", "coin_id", n=2).alias("top"), series.flag_bottom_n("chg", "d", "coin_id", n=2).alias("bottom")).collect()
    assert {r.coin_id for r in flags if r.top} == {"lime", "pear"}
    assert {r.coin_id for r in flags if r.bottom} == {"kiwi", "fig"}


def test_volume_spikes_equal_a_sequential_mean(spark):
    volumes = {"a": [40.0, None, 10.0, 130.0, 20.0, 20.0, 95.0], "b": [0.0, 0.0, 3.0, None]}
    start = dt.datetime(2023, 3, 1)
    rows = [(c, start + dt.timedelta(hours=i), v) for c, values in volumes.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "coin_id string, at timestamp, volume double")
    out = series.volume_spikes(df, "coin_id", "at", "volume", lookback=2, multiplier=2.0).orderBy("coin_id", "at").collect()
    expected = []
    for values in volumes.values():
        for i, value in enumerate(values):
            seen = [v for v in values[max(0, i - 2):i + 1] if v is not None]
            mean = sum(seen) / len(seen) if seen else None
            expected.append(False if not mean else None if value is None else value > 2 * mean)
    assert [r.is_volume_spike for r in out] == expected
    assert sum(x is True for x in expected) >= 2


def test_windows_over_blocks_equal_windows_over_the_whole_series(spark):
    # "a" is dense for 60 days, has a gap of a year, and goes on with a point a month; "b" is short.
    hours = [*range(1440), *range(10_000, 30_000, 720)]
    rows = [("a", h * 3600, float(h * 37 % 101) if h % 11 else None) for h in hours] + [("b", h * 3600, 1.0) for h in range(5)]
    rows += [(None, 0, 2.0), ("c", None, 3.0)]
    df = spark.createDataFrame(rows, "k string, s bigint, v double").withColumn("at", F.timestamp_seconds("s"))
    cut = series.in_blocks(df, "k", "at", 50, block_rows=100)
    blocks = {r._block: r["count"] for r in cut.filter("k = 'a' AND NOT _lead_in").groupBy("_block").count().collect()}
    assert len(blocks) > 4 and sum(blocks.values()) == len(hours) and max(blocks.values()) < 500
    columns = ["k", "at", "avg_volume_7d", "is_volume_spike"]
    whole, parts = (
        sorted(map(str, series.volume_spikes(df, "k", "at", "v", 50, block_rows=n).select(columns).collect())) for n in (10 ** 9, 100)
    )
    plain = df.withColumn("m", F.avg("v").over(series.Window.partitionBy("k").orderBy("at").rowsBetween(-50, 0)))
    assert whole == parts and len(whole) == len(rows)
    assert {str(r.m) for r in plain.collect()} == {str(r.avg_volume_7d) for r in series.volume_spikes(df, "k", "at", "v", 50, block_rows=100).collect()}
