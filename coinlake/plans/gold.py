"""Silver → gold history tables and KPI dashboard slices.

Gold tables are pure functions of silver DataFrames; writing them (insert-only merge for
history, full replacement for KPI slices) is a separate step in ``plans.refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions import measures as M
from coinlake.operators import series as S
from coinlake.operators.joins import attach_daily_context, attach_names, flag_membership, latest_context
from coinlake.session import RunContext

def daily_market_summary(snapshots: DataFrame, run: RunContext) -> DataFrame:
    """Per coin and day: price range, top-five mover flags, share of the day's tracked market
    cap, distance from the all-time high and supply use.

    The three per-date windows share one partitioning (the date), so Spark plans them with a
    single exchange.  A date holds one row per listed coin, a bounded set.
    """
    s = snapshots.withColumnRenamed("snapshot_date", "summary_date")
    return s.select(
        "summary_date", "coin_id", "name", "symbol", "current_price_usd", "market_cap_usd",
        "market_cap_rank", "total_volume_24h_usd",
        M.price_range("high_24h_usd", "low_24h_usd").alias("price_range_24h_usd"),
        "price_change_pct_24h",
        S.flag_top_n("price_change_pct_24h", "summary_date", "coin_id").alias("is_top5_gainer"),
        S.flag_bottom_n("price_change_pct_24h", "summary_date", "coin_id").alias("is_top5_loser"),
        S.share_of_total("market_cap_usd", "summary_date").alias("mkt_cap_share_pct"),
        M.pct_change("current_price_usd", "ath_usd").alias("price_to_ath_pct"),
        M.supply_utilisation("circulating_supply", "total_supply").alias("supply_utilisation_pct"),
        F.lit(run.run_ts).alias("gold_processed_timestamp"),
    )


def ohlc_enriched(ohlc: DataFrame, run: RunContext) -> DataFrame:
    """Candle shape, 7- and 30-day trailing mean close and return against the previous candle.

    All windows are partitioned by coin; the range frames and the lag order by time, so the
    plan needs one exchange on ``coin_id`` and one sort.
    """
    return ohlc.select(
        "coin_id", "ohlc_timestamp", "ohlc_date", "open_price", "high_price", "low_price",
        "close_price",
        M.candle_body("open_price", "close_price").alias("candle_body"),
        M.price_range("high_price", "low_price").alias("candle_range"),
        M.is_bullish("open_price", "close_price").alias("is_bullish"),
        M.pct_change("close_price", "open_price").alias("pct_change_in_period"),
        S.rolling_mean("close_price", "coin_id", "ohlc_timestamp", 7).alias("rolling_7day_avg_close"),
        S.rolling_mean("close_price", "coin_id", "ohlc_timestamp", 30).alias("rolling_30day_avg_close"),
        S.period_return("close_price", "coin_id", "ohlc_timestamp").alias("daily_return_pct"),
        F.lit(run.run_ts).alias("gold_processed_timestamp"),
    )


TRENDING_ENRICHED = [
    "trend_run_date", "trend_position", "coin_id", "coin_name", "coin_symbol",
    "market_cap_rank", "coin_price", "price_change_24h_percent", "is_also_top50",
    "gold_processed_timestamp",
]


def trending_enriched(trending: DataFrame, snapshots: DataFrame, run: RunContext) -> DataFrame:
    """Trending rows flagged with whether the coin is in that day's market snapshot."""
    flagged = flag_membership(
        trending, snapshots, ["coin_id", "trend_run_date"], ["coin_id", "snapshot_date"], "is_also_top50"
    )
    return flagged.withColumn("gold_processed_timestamp", F.lit(run.run_ts)).select(*TRENDING_ENRICHED)


def global_daily(stats: DataFrame, run: RunContext) -> DataFrame:
    """Daily global figures with altcoin dominance, combined BTC+ETH share and sentiment."""
    alt, combined = M.dominance_split("btc_dominance_pct", "eth_dominance_pct")
    return stats.select(
        "stats_date", "total_market_cap_usd", "total_volume_24h_usd", "btc_dominance_pct",
        "eth_dominance_pct", alt.alias("altcoin_dominance_pct"),
        combined.alias("btc_eth_combined_pct"), "active_cryptos", "market_cap_change_pct_24h",
        M.sentiment("market_cap_change_pct_24h").alias("market_sentiment"),
        F.lit(run.run_ts).alias("gold_processed_timestamp"),
    )


# --------------------------------------------------------------------------- KPI slices

_GLOBAL_CONTEXT = {
    "total_market_cap_usd": "global_market_cap_usd",
    "btc_dominance_pct": "btc_dominance_pct",
    "market_sentiment": "market_sentiment",
}


def kpi_market_overview(summary: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Every coin on the latest market day with the latest global context (NULL if none)."""
    latest = S.latest_slice(summary, "summary_date")
    if daily is None:
        ctx = [F.lit(None).cast(t).alias(n) for n, t in
               (("global_market_cap_usd", "double"), ("btc_dominance_pct", "double"), ("market_sentiment", "string"))]
    else:
        ctx = latest_context(daily, _GLOBAL_CONTEXT)
    return latest.select(
        "coin_id", F.col("name").alias("coin_name"), "symbol",
        F.col("current_price_usd").alias("price_usd"), "market_cap_usd", "market_cap_rank",
        F.col("total_volume_24h_usd").alias("volume_24h_usd"), "price_change_pct_24h",
        "price_range_24h_usd", "mkt_cap_share_pct", "is_top5_gainer", "is_top5_loser",
        "price_to_ath_pct", F.col("summary_date").alias("snapshot_date"), *ctx,
    )


def kpi_gainers_losers(summary: DataFrame, days: int = 30) -> DataFrame:
    """Every coin of the trailing period with daily gain rank, category and mover badge."""
    recent = S.trailing_days(summary, "summary_date", days)
    return recent.select(
        F.col("summary_date").alias("date"), F.col("name").alias("coin_name"), "symbol",
        "price_change_pct_24h", F.col("current_price_usd").alias("price_usd"),
        S.rank_within("price_change_pct_24h", "summary_date").alias("gainer_rank_daily"),
        M.move_category("price_change_pct_24h").alias("category"),
        M.mover_badge("is_top5_gainer", "is_top5_loser").alias("gainer_loser_badge"),
    )


def kpi_volatility(enriched: DataFrame, snapshots: DataFrame, days: int = 90) -> DataFrame:
    """Per candle of the trailing period: 30-candle annualised volatility of returns, with
    means, candle shape and coin names.  The cut-off applies before the window, so the
    volatility warms up again at it."""
    recent = S.trailing_days(enriched, "ohlc_date", days)
    vol = recent.withColumn(
        "annualised_volatility_30d",
        S.rolling_volatility("daily_return_pct", "coin_id", "ohlc_timestamp"),
    )
    named = attach_names(vol, snapshots)
    return named.select(
        "coin_id", "coin_name", "ohlc_date", "close_price", "rolling_7day_avg_close",
        "rolling_30day_avg_close", "candle_range", "is_bullish", "candle_body",
        "daily_return_pct", "annualised_volatility_30d",
    )


def kpi_trending_widget(trending_enriched_df: DataFrame) -> DataFrame:
    """Trending coins of the latest trending day, renamed for the dashboard; no limit."""
    latest = S.latest_slice(trending_enriched_df, "trend_run_date")
    return latest.select(
        F.col("trend_position").alias("trending_position"), "coin_name",
        F.col("coin_symbol").alias("symbol"), "market_cap_rank", "coin_price",
        "price_change_24h_percent", F.col("is_also_top50").alias("is_in_top50"),
        F.col("trend_run_date").alias("snapshot_date"),
    )


def kpi_price_trends(hourly: DataFrame, snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """Full hourly history with trailing 169-point volume mean, spike flags, coin names and
    the same day's global context."""
    spikes = S.volume_spikes(hourly, "coin_id", "hour_timestamp", "volume_usd")
    named = attach_names(spikes, snapshots)
    ctx = attach_daily_context(named, daily, "hour_timestamp", _GLOBAL_CONTEXT)
    return ctx.select(
        "coin_id", "coin_name", "hour_timestamp", "price_usd", "volume_usd", "market_cap_usd",
        "avg_volume_7d", "spike_threshold", "is_volume_spike", "global_market_cap_usd",
        "btc_dominance_pct", "market_sentiment",
    )
