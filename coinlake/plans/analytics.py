"""Market analytics over the silver tables: resampling, risk, streaks, cross-feed checks.

Per-asset sequences use windows partitioned by coin and ordered by time; interval matches
between feeds (a snapshot and the hourly point before it, a candle and the hourly points
inside it) are equi-joins on ``(coin_id, time bucket)`` followed by a range filter, so no
coin's rows are ever paired with all of its other rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators import quality
from coinlake.operators.series import in_blocks
from coinlake.sources.tables import stored


def _series(key: str = "coin_id", ts: str = "hour_timestamp") -> Window:
    return Window.partitionBy(key).orderBy(ts)


def daily_candles(hourly: DataFrame) -> DataFrame:
    """Resample each coin's hourly series into daily open, high, low, close per UTC day."""
    h = hourly.withColumn("day", F.to_date("hour_timestamp"))
    return h.groupBy("coin_id", "day").agg(
        F.min_by("price_usd", "hour_timestamp").alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max_by("price_usd", "hour_timestamp").alias("close_price"),
        F.count(F.lit(1)).alias("n_points"),
        F.max_by("volume_usd", "hour_timestamp").alias("last_volume_24h"),
    )


def hourly_aligned(hourly: DataFrame) -> DataFrame:
    """One point per coin and clock hour: the earliest point inside the hour."""
    h = hourly.withColumn("hour", F.date_trunc("hour", "hour_timestamp"))
    first = F.min_by(F.struct("hour_timestamp", "price_usd", "market_cap_usd", "volume_usd"), "hour_timestamp")
    return h.groupBy("coin_id", "hour").agg(first.alias("f"), F.count(F.lit(1)).alias("n_points")).select(
        "coin_id", "hour", F.col("f.hour_timestamp").alias("source_ts"), F.col("f.price_usd").alias("price_usd"),
        F.col("f.market_cap_usd").alias("market_cap_usd"), F.col("f.volume_usd").alias("volume_usd"), "n_points",
    )


def hourly_gaps(hourly: DataFrame) -> DataFrame:
    """Per coin: first and last clock hour, hours expected between them, present, missing."""
    h = hourly.select("coin_id", F.date_trunc("hour", "hour_timestamp").alias("hour"))
    g = h.groupBy("coin_id").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.count_distinct("hour").alias("present_hours"),
    )
    expected = ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1).cast("bigint")
    return g.select(
        "coin_id", "first_hour", "last_hour", expected.alias("expected_hours"), "present_hours",
        (expected - F.col("present_hours")).alias("missing_hours"),
    )


def max_drawdown(ohlc: DataFrame) -> DataFrame:
    """Per coin: largest peak-to-trough fall of candle closes, with peak and trough times."""
    c = ohlc.filter(F.col("close_price") > 0).select("coin_id", "ohlc_timestamp", "close_price")
    w = _series("coin_id", "ohlc_timestamp")
    c = c.withColumn("peak", F.max("close_price").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.withColumn("drawdown", (1 - F.col("close_price") / F.col("peak")) * 100)
    worst = c.groupBy("coin_id").agg(
        F.max("drawdown").alias("max_drawdown_pct"),
        F.min_by(F.struct("ohlc_timestamp", "peak"), F.struct(-F.col("drawdown"), F.col("ohlc_timestamp"))).alias("t"),
        F.count(F.lit(1)).alias("n_candles"),
    )
    # The peak in force at the trough is a close reached at or before it; take its first time.
    peaks = c.join(
        worst.select("coin_id", F.col("t.ohlc_timestamp").alias("trough_ts"), F.col("t.peak").alias("trough_peak")),
        "coin_id",
    ).filter((F.col("ohlc_timestamp") <= F.col("trough_ts")) & (F.col("close_price") == F.col("trough_peak")))
    first_peak = peaks.groupBy("coin_id").agg(F.min("ohlc_timestamp").alias("peak_ts"))
    return worst.join(first_peak, "coin_id", "left").select(
        "coin_id", "max_drawdown_pct", "peak_ts", F.col("t.ohlc_timestamp").alias("trough_ts"), "n_candles"
    )


def bullish_streaks(ohlc: DataFrame) -> DataFrame:
    """Per coin: longest run of consecutive bullish candles (earliest among equals), its
    start and end, and the number of runs.  Gaps-and-islands with a running count of
    non-bullish candles as the run id."""
    w = _series("coin_id", "ohlc_timestamp")
    bull = F.coalesce(F.col("close_price") > F.col("open_price"), F.lit(False))
    c = ohlc.select("coin_id", "ohlc_timestamp", bull.alias("bull"))
    c = c.withColumn("run", F.sum(F.when(F.col("bull"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = c.filter("bull").groupBy("coin_id", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("ohlc_timestamp").alias("start"), F.max("ohlc_timestamp").alias("end")
    )
    best = F.min_by(F.struct("length", "start", "end"), F.struct(-F.col("length"), F.col("start")))
    return runs.groupBy("coin_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_streaks")).select(
        "coin_id", F.col("b.length").cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"), "n_streaks",
    )


EWMA_SCHEMA = "coin_id string, hour_timestamp timestamp, log_return double, ewma_vol_annualised double"


def _ewma_group(decay: float, periods_per_year: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_timestamp", kind="mergesort")
        price = pdf["price_usd"].to_numpy(dtype="float64")
        ret = np.full(len(price), np.nan)
        if len(price) > 1:
            ret[1:] = np.log(price[1:] / price[:-1])
        sq = pd.Series(ret * ret)
        # v_2 = r_2^2, then v_t = decay * v_(t-1) + (1 - decay) * r_t^2: an exponential
        # filter without bias adjustment, seeded with the first squared return.
        var = sq.iloc[1:].ewm(alpha=1 - decay, adjust=False, ignore_na=True).mean()
        vol = np.full(len(price), np.nan)
        vol[1:] = np.sqrt(var.to_numpy() * periods_per_year)
        return pd.DataFrame({
            "coin_id": pdf["coin_id"].to_numpy(), "hour_timestamp": pdf["hour_timestamp"].to_numpy(),
            "log_return": ret, "ewma_vol_annualised": vol,
        })

    return run


def ewma_volatility(hourly: DataFrame, decay: float = 0.94, periods_per_year: float = 24 * 365) -> DataFrame:
    """Per coin and hourly point: log return and annualised exponentially weighted volatility.

    The recursion is sequential per coin, so it runs as a grouped pandas function: Spark
    shuffles the points by coin and each group holds one coin's deduplicated series, bounded
    by the covered time span and the hourly resolution.
    """
    pts = hourly.select("coin_id", "hour_timestamp", "price_usd")
    out = pts.groupBy("coin_id").applyInPandas(_ewma_group(decay, periods_per_year), EWMA_SCHEMA)
    return out.select(
        "coin_id", "hour_timestamp",
        F.when(~F.isnan("log_return"), F.col("log_return")).alias("log_return"),
        F.when(~F.isnan("ewma_vol_annualised"), F.col("ewma_vol_annualised")).alias("ewma_vol_annualised"),
    )


def price_outliers(hourly: DataFrame, lookback: int = 24, threshold: float = 4.0) -> DataFrame:
    """Hourly prices more than ``threshold`` sample deviations from the mean of the previous
    ``lookback`` points of the coin (the point itself excluded)."""
    w = Window.partitionBy("coin_id", "_block").orderBy("hour_timestamp").rowsBetween(-lookback, -1)
    prices = in_blocks(hourly.select("coin_id", "hour_timestamp", "price_usd"), "coin_id", "hour_timestamp", lookback)
    h = prices.select(
        "coin_id", "hour_timestamp", "price_usd", "_lead_in",
        F.count("price_usd").over(w).alias("n_prev"),
        F.count(F.lit(1)).over(w).alias("n_rows"),
        F.avg("price_usd").over(w).alias("mean_24"),
        F.stddev_samp("price_usd").over(w).alias("std_24"),
    )
    z = (F.col("price_usd") - F.col("mean_24")) / F.col("std_24")
    return h.filter(~F.col("_lead_in") & (F.col("n_rows") == lookback) & (F.col("std_24") > 0)).withColumn("z_score", z).filter(
        F.abs("z_score") > threshold
    ).select("coin_id", "hour_timestamp", "price_usd", "mean_24", "std_24", "z_score")


def _bucket(ts, seconds: int):
    return F.floor(F.unix_seconds(ts) / seconds).cast("bigint")


def price_cross_check(snapshots: DataFrame, hourly: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Each snapshot price against the same coin's latest hourly price at most
    ``max_gap_hours`` before it.

    Hourly points are bucketed by ``max_gap_hours``; a snapshot probes its own bucket and
    the one before, so the join is an equi-join on (coin, bucket) with a range filter.
    """
    width = max_gap_hours * 3600
    s = snapshots.select("coin_id", "snapshot_date", "snapshot_timestamp", F.col("current_price_usd").alias("snapshot_price"))
    probes = s.withColumn("bucket", F.explode(F.array(_bucket(F.col("snapshot_timestamp"), width) - 1,
                                                         _bucket(F.col("snapshot_timestamp"), width))))
    h = hourly.select("coin_id", F.col("hour_timestamp").alias("hourly_ts"), F.col("price_usd").alias("hourly_price"),
                      _bucket(F.col("hour_timestamp"), width).alias("bucket"))
    m = probes.join(h, ["coin_id", "bucket"]).filter(
        (F.col("hourly_ts") <= F.col("snapshot_timestamp"))
        & (F.col("hourly_ts") >= F.col("snapshot_timestamp") - F.expr(f"INTERVAL {max_gap_hours} HOURS"))
    )
    best = m.groupBy("coin_id", "snapshot_date").agg(
        F.max_by(F.struct("hourly_ts", "hourly_price"), "hourly_ts").alias("h")
    )
    out = s.join(best, ["coin_id", "snapshot_date"], "left")
    gap = (F.col("snapshot_price") - F.col("h.hourly_price")) / F.col("h.hourly_price") * 100
    return out.select(
        "coin_id", "snapshot_date", "snapshot_price", F.col("h.hourly_ts").alias("hourly_ts"),
        F.col("h.hourly_price").alias("hourly_price"), gap.alias("gap_pct"),
    )


def candle_hourly_consistency(ohlc: DataFrame, hourly: DataFrame, hours: int = 4) -> DataFrame:
    """Per candle at time t: hourly points of the coin in (t - hours, t], and how many lie
    below its low or above its high (a NULL bound counts nothing).

    Points are bucketed by the candle width; a candle probes the two buckets its interval can
    touch, joined on (coin, bucket) and filtered to the interval.
    """
    width = hours * 3600
    c = ohlc.select("coin_id", "ohlc_timestamp", "low_price", "high_price")
    probes = c.withColumn("bucket", F.explode(F.array(
        _bucket(F.col("ohlc_timestamp") - F.expr(f"INTERVAL {hours} HOURS"), width),
        _bucket(F.col("ohlc_timestamp"), width)))).dropDuplicates(["coin_id", "ohlc_timestamp", "bucket"])
    h = hourly.select("coin_id", "hour_timestamp", "price_usd", _bucket(F.col("hour_timestamp"), width).alias("bucket"))
    m = probes.join(h, ["coin_id", "bucket"]).filter(
        (F.col("hour_timestamp") > F.col("ohlc_timestamp") - F.expr(f"INTERVAL {hours} HOURS"))
        & (F.col("hour_timestamp") <= F.col("ohlc_timestamp"))
    )
    counts = m.groupBy("coin_id", "ohlc_timestamp").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("price_usd") < F.col("low_price")).alias("n_below"),
        F.count_if(F.col("price_usd") > F.col("high_price")).alias("n_above"),
    )
    return c.select("coin_id", "ohlc_timestamp").join(counts, ["coin_id", "ohlc_timestamp"], "left").select(
        "coin_id", "ohlc_timestamp",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ("n_points", "n_below", "n_above")],
    )


def fetch_revision_conflicts(chart_candidates: DataFrame) -> DataFrame:
    """Hourly points reported by several fetches with different prices, and the fetch the
    silver table kept (earliest load order)."""
    ok = quality.apply_rules(chart_candidates, quality.hourly_rules())
    order = F.struct("bronze_loaded_at", "ingest_ts", "source_file_path", "element_pos")
    g = ok.groupBy("coin_id", "hour_timestamp").agg(
        F.count_distinct("source_file_path").alias("n_files"),
        F.count_distinct("price_usd").alias("n_prices"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.min_by("source_file_path", order).alias("kept_file"),
    )
    return g.filter((F.col("n_files") >= 2) & (F.col("n_prices") >= 2))


def movers_with_volume_spikes(summary: DataFrame, price_trends: DataFrame) -> DataFrame:
    """Top-five gainers and losers of each day joined with that day's volume spikes."""
    movers = summary.filter(F.col("is_top5_gainer") | F.col("is_top5_loser"))
    spikes = price_trends.filter(F.col("is_volume_spike")).groupBy(
        "coin_id", F.to_date("hour_timestamp").alias("summary_date")
    ).agg(
        F.count(F.lit(1)).alias("spike_hours"),
        F.max(F.col("volume_usd") / F.col("avg_volume_7d")).alias("max_volume_ratio"),
    )
    mover = (
        F.when(F.col("is_top5_gainer") & F.col("is_top5_loser"), F.lit("both"))
        .when(F.col("is_top5_gainer"), F.lit("gainer")).otherwise(F.lit("loser"))
    )
    return movers.join(spikes, ["coin_id", "summary_date"]).select(
        "summary_date", "coin_id", "price_change_pct_24h", mover.alias("mover"), "spike_hours", "max_volume_ratio"
    )


# --------------------------------------------------------------------------- sketches


def approx_distinct_coins_daily(chart_points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact point count and a HyperLogLog++ estimate of distinct coins."""
    p = chart_points.filter(F.col("coin_id").isNotNull() & F.col("hour_timestamp").isNotNull())
    return p.groupBy(F.to_date("hour_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("approx_coins"),
    )


def approx_price_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per coin: 5th, 50th and 95th percentile price from a mergeable quantile sketch with
    rank error at most n / ``accuracy``."""
    q = F.percentile_approx("price_usd", [0.05, 0.5, 0.95], accuracy)
    return hourly.filter(F.col("price_usd").isNotNull()).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("coin_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def trending_heavy_hitters(trending_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Coins making up at least ``min_share`` of all trending entries, with their shares.

    Counts per coin are combined inside each task before the shuffle (one pass over the
    rows); the grand total comes from the per-coin counts and enters the plan as a constant.
    Shares are exact, so they are within any error bound of a streaming sketch.
    """
    rows = trending_rows.filter(F.col("coin_id").isNotNull())
    per_coin = rows.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_coin.agg(F.sum("n").alias("total")).first()["total"] or 0
    if total == 0:
        return per_coin.select("coin_id", F.lit(0.0).alias("est_share")).limit(0)
    return per_coin.select("coin_id", (F.col("n") / F.lit(float(total))).alias("est_share")).filter(
        F.col("est_share") >= min_share
    )


# --------------------------------------------------------------------------- co-movement


def daily_returns(candles: DataFrame) -> DataFrame:
    """Per coin and day: close / previous calendar day's close - 1, only when both exist."""
    w = Window.partitionBy("coin_id").orderBy("day")
    prev_close, prev_day = F.lag("close_price").over(w), F.lag("day").over(w)
    return candles.select(
        "coin_id", "day",
        F.when(F.date_diff("day", prev_day) == 1, F.col("close_price") / prev_close - 1).alias("ret"),
    ).filter(F.col("ret").isNotNull())


def return_correlation(candles: DataFrame, min_days: int = 20) -> DataFrame:
    """Pearson correlation of daily returns for every coin pair with ``min_days`` common days."""
    from coinlake.operators.correlation import pairwise_correlation

    return pairwise_correlation(daily_returns(candles), "coin_id", "day", "ret", min_obs=min_days)


def correlation_clusters(pairs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Connected components of the graph linking coin pairs with correlation >= threshold;
    each coin's cluster is named by its least coin id."""
    from coinlake.operators.graph import connected_components

    pairs = stored(pairs, "pairs")
    nodes = pairs.select(F.col("coin_a").alias("node")).union(pairs.select(F.col("coin_b").alias("node"))).distinct()
    edges = pairs.filter(F.col("correlation") >= threshold).select(F.col("coin_a").alias("src"), F.col("coin_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("coin_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# --------------------------------------------------------------------------- models


def coin_profiles(candles: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Per coin: mean and volatility of daily returns, worst drawdown of daily closes, mean
    candle range relative to close, and share of bullish candles."""
    r = daily_returns(candles).groupBy("coin_id").agg(
        F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("return_volatility"),
        F.count(F.lit(1)).alias("n_days"),
    )
    w = Window.partitionBy("coin_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dd = candles.filter(F.col("close_price") > 0).withColumn("peak", F.max("close_price").over(w)).groupBy("coin_id").agg(
        F.max(1 - F.col("close_price") / F.col("peak")).alias("max_drawdown")
    )
    shape = ohlc.filter(F.col("close_price") > 0).groupBy("coin_id").agg(
        F.avg((F.col("high_price") - F.col("low_price")) / F.col("close_price")).alias("mean_range"),
        F.avg(F.when(F.col("close_price") > F.col("open_price"), 1.0).otherwise(0.0)).alias("bullish_share"),
    )
    return r.join(dd, "coin_id", "left").join(shape, "coin_id", "left")


REGIME_FEATURES = ["mean_return", "return_volatility", "max_drawdown", "mean_range", "bullish_share"]


def coin_regimes(candles: DataFrame, ohlc: DataFrame, k: int = 4) -> DataFrame:
    """Market regimes: k-means on standardised return and risk profiles of the coins."""
    from coinlake.operators.ml import kmeans_regimes

    # Fitting passes over the profiles several times.
    profiles = stored(coin_profiles(stored(candles, "candles"), ohlc).filter(F.col("n_days") >= 2), "profiles")
    n = profiles.count()
    if n == 0:
        return profiles.withColumn("regime", F.lit(None).cast("int"))
    return kmeans_regimes(profiles, REGIME_FEATURES, k=min(k, n)).select("coin_id", *REGIME_FEATURES, "n_days", "regime")


DIRECTION_FEATURES = [
    "ret_1d", "ret_3d", "day_range", "candle_body_pct", "bullish_candles", "spike_hours", "is_trending", "trend_position",
]


def direction_features(candles: DataFrame, ohlc: DataFrame, price_trends: DataFrame, trending: DataFrame) -> DataFrame:
    """Per coin and day: recent returns, intraday range, candle shape, volume spikes and
    trending status, with the label ``next_up`` (next calendar day's close above today's)."""
    w = Window.partitionBy("coin_id").orderBy("day")
    c = candles.select("coin_id", "day", "close_price", "high_price", "low_price")
    c = c.withColumn("ret_1d", F.col("close_price") / F.lag("close_price").over(w) - 1)
    c = c.withColumn("ret_3d", F.col("close_price") / F.lag("close_price", 3).over(w) - 1)
    c = c.withColumn("day_range", (F.col("high_price") - F.col("low_price")) / F.col("close_price"))
    nxt, nxt_day = F.lead("close_price").over(w), F.lead("day").over(w)
    c = c.withColumn("next_up", F.when(F.date_diff(nxt_day, "day") == 1, (nxt > F.col("close_price")).cast("int")))
    candle = ohlc.filter(F.col("close_price") > 0).groupBy("coin_id", F.col("ohlc_date").alias("day")).agg(
        F.avg(F.abs(F.col("close_price") - F.col("open_price")) / F.col("close_price")).alias("candle_body_pct"),
        F.sum(F.when(F.col("close_price") > F.col("open_price"), 1).otherwise(0)).alias("bullish_candles"),
    )
    spikes = price_trends.groupBy("coin_id", F.to_date("hour_timestamp").alias("day")).agg(
        F.sum(F.when(F.col("is_volume_spike"), 1).otherwise(0)).alias("spike_hours")
    )
    trend = trending.groupBy("coin_id", F.col("trend_run_date").alias("day")).agg(
        F.lit(1.0).alias("is_trending"), F.min("trend_position").cast("double").alias("trend_position")
    )
    return c.join(candle, ["coin_id", "day"], "left").join(spikes, ["coin_id", "day"], "left").join(
        trend, ["coin_id", "day"], "left"
    )


def next_day_direction(candles: DataFrame, ohlc: DataFrame, price_trends: DataFrame, trending: DataFrame, model_path: str) -> DataFrame:
    """Logistic model of next-day direction, trained on earlier days, applied to all days.

    A coin's last day has no outcome yet: ``next_up`` is NULL and ``probability`` the forecast."""
    from coinlake.operators.ml import time_split, train_and_score

    feats = time_split(stored(direction_features(candles, ohlc, price_trends, trending), "features"), "day")
    scored = train_and_score(feats, DIRECTION_FEATURES, "next_up", model_path)
    return scored.select("coin_id", "day", *DIRECTION_FEATURES, F.col("next_up").cast("int").alias("next_up"),
                         "split", "probability", F.col("prediction").cast("int").alias("prediction"))


SPIKE_FEATURES = ["volume_ratio", "ret_1h", "ret_24h", "hour_of_day", "is_spike_now", "market_change_24h", "btc_dominance"]


def spike_features(price_trends: DataFrame, global_daily: DataFrame) -> DataFrame:
    """Per coin and hour: volume against its trailing mean, recent returns, hour of day,
    current spike flag and same-day global context, with the label ``next_is_spike``."""
    w = Window.partitionBy("coin_id").orderBy("hour_timestamp")
    p = price_trends.select("coin_id", "hour_timestamp", "price_usd", "volume_usd", "avg_volume_7d", "is_volume_spike")
    p = p.select(
        "coin_id", "hour_timestamp",
        (F.col("volume_usd") / F.col("avg_volume_7d")).alias("volume_ratio"),
        (F.col("price_usd") / F.lag("price_usd").over(w) - 1).alias("ret_1h"),
        (F.col("price_usd") / F.lag("price_usd", 24).over(w) - 1).alias("ret_24h"),
        F.hour("hour_timestamp").cast("double").alias("hour_of_day"),
        F.col("is_volume_spike").cast("double").alias("is_spike_now"),
        F.lead("is_volume_spike").over(w).cast("int").alias("next_is_spike"),
    )
    g = global_daily.select(
        F.col("stats_date").alias("_d"), F.col("market_cap_change_pct_24h").alias("market_change_24h"),
        F.col("btc_dominance_pct").alias("btc_dominance"),
    )
    # One row per calendar day; broadcast once its size is checked.
    from coinlake.operators.joins import broadcast_if_small

    return p.join(broadcast_if_small(g, 200_000), F.to_date("hour_timestamp") == F.col("_d"), "left").drop("_d")


def volume_spike_forecast(price_trends: DataFrame, global_daily: DataFrame, model_path: str) -> DataFrame:
    """Probability that a coin's next hourly point is a volume spike, from a logistic model
    trained on earlier hours.  A coin's last hour has no outcome yet: ``next_is_spike`` is NULL."""
    from coinlake.operators.ml import time_split, train_and_score

    feats = stored(time_split(spike_features(price_trends, global_daily), "hour_timestamp"), "features")
    scored = train_and_score(feats, SPIKE_FEATURES, "next_is_spike", model_path)
    return scored.select("coin_id", "hour_timestamp", *SPIKE_FEATURES, F.col("next_is_spike").cast("int").alias("next_is_spike"),
                         "split", "probability", F.col("prediction").cast("int").alias("prediction"))


def peg_deviation_episodes(hourly: DataFrame, band: float = 0.005, peg: float = 1.0, pegged_within: float = 0.02) -> DataFrame:
    """Episodes in which a dollar-pegged coin trades more than ``band`` away from ``peg``.

    A coin counts as pegged when its median hourly price (from a quantile sketch) lies within
    ``pegged_within`` of the peg.  An episode is a maximal run of consecutive off-band points
    of the coin (gaps-and-islands over its series); it reports start, end, points and the
    worst deviation in percent (signed: above or below the peg).
    """
    medians = hourly.groupBy("coin_id").agg(F.percentile_approx("price_usd", 0.5, 10_000).alias("median"))
    pegged = medians.filter(F.abs(F.col("median") - peg) <= pegged_within * peg).select("coin_id")
    pts = hourly.join(pegged, "coin_id").select("coin_id", "hour_timestamp", "price_usd")
    off = F.abs(F.col("price_usd") - peg) > band * peg
    w = Window.partitionBy("coin_id").orderBy("hour_timestamp")
    pts = pts.withColumn("off", off).withColumn(
        "run", F.sum(F.when(F.col("off"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    dev = (F.col("price_usd") / peg - 1) * 100
    episodes = pts.filter("off").withColumn("dev", dev).groupBy("coin_id", "run").agg(
        F.min("hour_timestamp").alias("episode_start"),
        F.max("hour_timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("n_points"),
        F.max_by("dev", F.struct(F.abs("dev"), F.col("hour_timestamp"))).alias("worst_deviation_pct"),
    )
    return episodes.select("coin_id", "episode_start", "episode_end", "n_points", "worst_deviation_pct")
