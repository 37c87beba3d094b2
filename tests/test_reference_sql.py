"""Silver, gold and KPI jobs compared with independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from coinlake.plans import jobs
from coinlake.plans import reference_sql as R
from tests.conftest import data_dir, duck
from tests.compare import assert_same_rows

CASES = [
    ("parse_markets", jobs.parse_markets, R.PARSE_MARKETS, ()),
    ("parse_ohlc", jobs.parse_ohlc, R.PARSE_OHLC, ()),
    ("parse_market_chart", jobs.parse_market_chart, R.PARSE_MARKET_CHART, ()),
    ("parse_trending", jobs.parse_trending, R.PARSE_TRENDING, ()),
    ("parse_global", jobs.parse_global, R.PARSE_GLOBAL, ()),
    ("load_market_snapshot_all", lambda s, d: jobs.Lake(s, d).silver("market_snapshot"), R.MARKET_SNAPSHOT, ("silver_processed_timestamp",)),
    ("load_ohlc_history_all", lambda s, d: jobs.Lake(s, d).silver("ohlc_history"), R.OHLC_HISTORY, ("silver_processed_timestamp",)),
    ("load_hourly_timeseries_all", lambda s, d: jobs.Lake(s, d).silver("hourly_timeseries"), R.HOURLY_TIMESERIES, ("silver_processed_timestamp",)),
    ("load_trending_coins_all", lambda s, d: jobs.Lake(s, d).silver("trending_coins"), R.TRENDING_COINS, ("silver_processed_timestamp",)),
    ("load_global_stats_all", lambda s, d: jobs.Lake(s, d).silver("global_stats"), R.GLOBAL_STATS, ("silver_processed_timestamp",)),
    ("build_daily_market_summary", jobs.build_daily_market_summary, R.DAILY_MARKET_SUMMARY, ("gold_processed_timestamp",)),
    ("build_ohlc_enriched", jobs.build_ohlc_enriched, R.OHLC_ENRICHED, ("gold_processed_timestamp",)),
    ("build_trending_enriched", jobs.build_trending_enriched, R.TRENDING_ENRICHED, ("gold_processed_timestamp",)),
    ("build_global_daily", jobs.build_global_daily, R.GLOBAL_DAILY, ("gold_processed_timestamp",)),
    ("kpi_market_overview", jobs.kpi_market_overview, R.KPI_MARKET_OVERVIEW, ()),
    ("kpi_gainers_losers", jobs.kpi_gainers_losers, R.KPI_GAINERS_LOSERS, ()),
    ("kpi_volatility", jobs.kpi_volatility, R.KPI_VOLATILITY, ()),
    ("kpi_trending_widget", jobs.kpi_trending_widget, R.KPI_TRENDING_WIDGET, ()),
    ("kpi_price_trends", jobs.kpi_price_trends, R.KPI_PRICE_TRENDS, ()),
    ("top_universe", jobs.top_universe, R.TOP_UNIVERSE, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,exclude", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, exclude):
    root = data_dir(folder)
    expected = duck(root).execute(sql).df()
    assert_same_rows(job(spark, root), expected, exclude)


REPORT_CASES = [
    ("quality_rejects", jobs.quality_rejects, R.QUALITY_REJECTS),
    ("drop_rate_gate", jobs.drop_rate_gate, R.DROP_RATE_GATE),
    ("read_latest_batch", jobs.read_latest_batch, R.READ_LATEST_BATCH),
    ("read_incremental_batch", jobs.read_incremental_batch, R.READ_INCREMENTAL_BATCH),
    ("current_bookmarks", jobs.current_bookmarks, R.CURRENT_BOOKMARKS),
    ("bronze_health_report", jobs.bronze_health_report, R.BRONZE_HEALTH_REPORT),
    ("pending_load_report", jobs.pending_load_report, R.PENDING_LOAD_REPORT),
    ("late_file_report", jobs.late_file_report, R.LATE_FILE_REPORT),
    ("run_coverage_report", jobs.run_coverage_report, R.RUN_COVERAGE_REPORT),
    ("landing_backlog_report", jobs.landing_backlog_report, R.LANDING_BACKLOG_REPORT),
    ("symbol_collisions", jobs.symbol_collisions, R.SYMBOL_COLLISIONS),
    ("coin_directory", jobs.coin_directory, R.COIN_DIRECTORY),
    ("market_breadth_daily", jobs.market_breadth_daily, R.MARKET_BREADTH_DAILY),
    ("trending_frequency", jobs.trending_frequency, R.TRENDING_FREQUENCY),
    ("trending_new_entrants", jobs.trending_new_entrants, R.TRENDING_NEW_ENTRANTS),
    ("daily_candles_from_hourly", jobs.daily_candles_from_hourly, R.DAILY_CANDLES_FROM_HOURLY),
    ("hourly_aligned_series", jobs.hourly_aligned_series, R.HOURLY_ALIGNED_SERIES),
    ("hourly_gap_report", jobs.hourly_gap_report, R.HOURLY_GAP_REPORT),
    ("max_drawdown", jobs.max_drawdown, R.MAX_DRAWDOWN),
    ("bullish_streaks", jobs.bullish_streaks, R.BULLISH_STREAKS),
    ("price_outlier_flags", jobs.price_outlier_flags, R.PRICE_OUTLIER_FLAGS),
    ("price_cross_check", jobs.price_cross_check, R.PRICE_CROSS_CHECK),
    ("candle_hourly_consistency", jobs.candle_hourly_consistency, R.CANDLE_HOURLY_CONSISTENCY),
    ("fetch_revision_conflicts", jobs.fetch_revision_conflicts, R.FETCH_REVISION_CONFLICTS),
    ("movers_with_volume_spikes", jobs.movers_with_volume_spikes, R.MOVERS_WITH_VOLUME_SPIKES),
    ("stablecoin_peg_deviation", jobs.stablecoin_peg_deviation, R.STABLECOIN_PEG_DEVIATION),
    ("dominance_trend_daily", jobs.dominance_trend_daily, R.DOMINANCE_TREND_DAILY),
    ("listing_churn_daily", jobs.listing_churn_daily, R.LISTING_CHURN_DAILY),
    ("cap_weighted_index", jobs.cap_weighted_index, R.CAP_WEIGHTED_INDEX),
    ("trending_event_study", jobs.trending_event_study, R.TRENDING_EVENT_STUDY),
    ("restate_open_candles", jobs.restate_open_candles, R.RESTATE_OPEN_CANDLES),
    ("gold_freeze_audit", jobs.gold_freeze_audit, R.GOLD_FREEZE_AUDIT),
    ("coin_risk_profile", jobs.coin_risk_profile, R.COIN_RISK_PROFILE),
    ("momentum_backtest", jobs.momentum_backtest, R.MOMENTUM_BACKTEST),
    ("point_in_time_features", jobs.point_in_time_features, R.POINT_IN_TIME_FEATURES),
    ("payload_field_profile", jobs.payload_field_profile, R.PAYLOAD_FIELD_PROFILE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    expected = duck(root).execute(sql).df()
    assert_same_rows(job(spark, root), expected)
