"""Reference SQL (DuckDB dialect) stating what the silver, gold and KPI jobs compute.

Each constant is a complete query over the raw tables registered as views under their
names (``coins_markets_raw``, ``ohlc_raw``, ...), written independently of the Spark jobs so
that tests can compare the two.  Derived timestamps are naive UTC, so results do not depend
on the session time zone.  Processing timestamps (the run instant) are left out, since they
differ per run.
"""

from __future__ import annotations

# A finite decimal literal: optional sign, digits with an optional fraction, optional exponent.
_NUM_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _num(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_NUM_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def _long(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS BIGINT)"


def _int(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS INTEGER)"


def _ms_ts(x: str) -> str:
    return f"(to_timestamp(trunc({_num(x)} / 1000)) AT TIME ZONE 'UTC')"


def _s_ts(x: str) -> str:
    return f"(to_timestamp({_num(x)}) AT TIME ZONE 'UTC')"


def _iso(x: str) -> str:
    return f"(TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


_ORDER = "bronze_loaded_at, ingest_ts NULLS FIRST, source_file_path, element_pos"

MARKETS_CANDIDATES = f"""
SELECT source_file_path, bronze_loaded_at, ingest_ts, element_pos,
       c.id AS coin_id, upper(c.symbol) AS symbol, c.name AS name,
       CAST({_iso('c.last_updated')} AS DATE) AS snapshot_date,
       {_iso('c.last_updated')} AS snapshot_timestamp,
       {_num('c.current_price')} AS current_price_usd,
       {_long('c.market_cap')} AS market_cap_usd,
       {_int('c.market_cap_rank')} AS market_cap_rank,
       coalesce({_long('c.total_volume')}, 0) AS total_volume_24h_usd,
       {_num('c.high_24h')} AS high_24h_usd, {_num('c.low_24h')} AS low_24h_usd,
       {_num('c.price_change_24h')} AS price_change_24h_usd,
       {_num('c.price_change_percentage_24h')} AS price_change_pct_24h,
       {_num('c.circulating_supply')} AS circulating_supply,
       {_num('c.total_supply')} AS total_supply, {_num('c.ath')} AS ath_usd,
       CAST({_iso('c.ath_date')} AS DATE) AS ath_date, pipeline_run_id
FROM (SELECT source_file_path, bronze_loaded_at, pipeline_run_id,
             {_iso('ingestion_timestamp')} AS ingest_ts,
             unnest(payload) AS c, generate_subscripts(payload, 1) - 1 AS element_pos
      FROM coins_markets_raw)
"""

OHLC_CANDIDATES = f"""
SELECT source_file_path, bronze_loaded_at, ingest_ts, element_pos, coin_id,
       {_ms_ts('c[1]')} AS ohlc_timestamp, CAST({_ms_ts('c[1]')} AS DATE) AS ohlc_date,
       {_num('c[2]')} AS open_price, {_num('c[3]')} AS high_price,
       {_num('c[4]')} AS low_price, {_num('c[5]')} AS close_price, pipeline_run_id
FROM (SELECT source_file_path, bronze_loaded_at, pipeline_run_id, coin_id,
             {_iso('ingestion_timestamp')} AS ingest_ts,
             unnest(payload) AS c, generate_subscripts(payload, 1) - 1 AS element_pos
      FROM ohlc_raw)
"""

CHART_CANDIDATES = f"""
SELECT source_file_path, bronze_loaded_at, ingest_ts, i AS element_pos, coin_id,
       {_ms_ts('p[i + 1][1]')} AS hour_timestamp, {_num('p[i + 1][2]')} AS price_usd,
       {_long('m[i + 1][2]')} AS market_cap_usd, {_long('v[i + 1][2]')} AS volume_usd,
       pipeline_run_id
FROM (SELECT *, unnest(range(n)) AS i
      FROM (SELECT source_file_path, bronze_loaded_at, pipeline_run_id, coin_id,
                   {_iso('ingestion_timestamp')} AS ingest_ts,
                   payload.prices AS p, payload.market_caps AS m, payload.total_volumes AS v,
                   CASE WHEN payload.prices IS NULL OR payload.market_caps IS NULL
                             OR payload.total_volumes IS NULL THEN 0
                        ELSE least(len(payload.prices), len(payload.market_caps),
                                   len(payload.total_volumes)) END AS n
            FROM market_chart_raw))
"""

TRENDING_CANDIDATES = f"""
SELECT source_file_path, bronze_loaded_at, ingest_ts, element_pos,
       CAST(ingest_ts AS DATE) AS trend_run_date,
       {_int('c.item.score')} + 1 AS trend_position, c.item.id AS coin_id,
       c.item.name AS coin_name, upper(c.item.symbol) AS coin_symbol,
       {_int('c.item.market_cap_rank')} AS market_cap_rank,
       {_num('c.item.data.price')} AS coin_price,
       {_num('c.item.data.price_change_percentage_24h.usd')} AS price_change_24h_percent,
       pipeline_run_id
FROM (SELECT source_file_path, bronze_loaded_at, pipeline_run_id,
             {_iso('ingestion_timestamp')} AS ingest_ts,
             unnest(payload.coins) AS c, generate_subscripts(payload.coins, 1) - 1 AS element_pos
      FROM trending_raw)
"""

GLOBAL_CANDIDATES = f"""
SELECT source_file_path, bronze_loaded_at, {_iso('ingestion_timestamp')} AS ingest_ts,
       0 AS element_pos,
       CAST({_s_ts('payload.data.updated_at')} AS DATE) AS stats_date,
       {_s_ts('payload.data.updated_at')} AS stats_timestamp,
       {_num('payload.data.total_market_cap.usd')} AS total_market_cap_usd,
       {_num('payload.data.total_volume.usd')} AS total_volume_24h_usd,
       {_num('payload.data.market_cap_percentage.btc')} AS btc_dominance_pct,
       {_num('payload.data.market_cap_percentage.eth')} AS eth_dominance_pct,
       {_int('payload.data.active_cryptocurrencies')} AS active_cryptos,
       {_num('payload.data.market_cap_change_percentage_24h_usd')} AS market_cap_change_pct_24h,
       pipeline_run_id
FROM global_raw
"""

PARSE_MARKETS = f"""
SELECT source_file_path, bronze_loaded_at, CAST(element_pos AS INTEGER) AS element_pos, coin_id,
       symbol, name, snapshot_date, snapshot_timestamp, current_price_usd, market_cap_usd,
       market_cap_rank, total_volume_24h_usd, high_24h_usd, low_24h_usd, price_change_24h_usd,
       price_change_pct_24h, circulating_supply, total_supply, ath_usd, ath_date, pipeline_run_id
FROM ({MARKETS_CANDIDATES})
"""

PARSE_OHLC = f"""
SELECT source_file_path, bronze_loaded_at, CAST(element_pos AS INTEGER) AS element_pos, coin_id,
       ohlc_timestamp, ohlc_date, open_price, high_price, low_price, close_price, pipeline_run_id
FROM ({OHLC_CANDIDATES})
"""

PARSE_MARKET_CHART = f"""
SELECT source_file_path, bronze_loaded_at, CAST(element_pos AS INTEGER) AS element_pos, coin_id,
       hour_timestamp, price_usd, market_cap_usd, volume_usd, pipeline_run_id
FROM ({CHART_CANDIDATES})
"""

PARSE_TRENDING = f"""
SELECT source_file_path, bronze_loaded_at, CAST(element_pos AS INTEGER) AS element_pos,
       trend_run_date, trend_position, coin_id, coin_name, coin_symbol, market_cap_rank,
       coin_price, price_change_24h_percent, pipeline_run_id
FROM ({TRENDING_CANDIDATES})
"""

PARSE_GLOBAL = f"""
SELECT source_file_path, bronze_loaded_at, stats_date, stats_timestamp, total_market_cap_usd,
       total_volume_24h_usd, btc_dominance_pct, eth_dominance_pct, active_cryptos,
       market_cap_change_pct_24h, pipeline_run_id
FROM ({GLOBAL_CANDIDATES})
"""


def _earliest(candidates: str, rules: str, keys: str, columns: str) -> str:
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {_ORDER}) AS rn
  FROM ({candidates}) WHERE {rules}) WHERE rn = 1
"""


_MARKET_RULES = (
    "coin_id IS NOT NULL AND snapshot_date IS NOT NULL AND current_price_usd > 0 "
    "AND market_cap_usd > 0 AND (price_change_pct_24h IS NULL "
    "OR price_change_pct_24h BETWEEN -10000 AND 10000)"
)

MARKET_SNAPSHOT = _earliest(
    MARKETS_CANDIDATES,
    _MARKET_RULES,
    "coin_id, snapshot_date",
    "coin_id, symbol, name, snapshot_date, snapshot_timestamp, current_price_usd, "
    "market_cap_usd, market_cap_rank, total_volume_24h_usd, high_24h_usd, low_24h_usd, "
    "price_change_24h_usd, price_change_pct_24h, circulating_supply, total_supply, ath_usd, "
    "ath_date, pipeline_run_id",
)

_OHLC_RULES = (
    "coin_id IS NOT NULL AND ohlc_timestamp IS NOT NULL AND ohlc_date IS NOT NULL "
    "AND open_price >= 0 AND close_price >= 0 "
    "AND (high_price IS NULL OR low_price IS NULL OR high_price >= low_price)"
)

OHLC_HISTORY = _earliest(
    OHLC_CANDIDATES,
    _OHLC_RULES,
    "coin_id, ohlc_timestamp",
    "coin_id, ohlc_timestamp, ohlc_date, open_price, high_price, low_price, close_price, "
    "pipeline_run_id",
)

_HOURLY_RULES = (
    "coin_id IS NOT NULL AND hour_timestamp IS NOT NULL AND price_usd > 0 "
    "AND (volume_usd IS NULL OR volume_usd >= 0)"
)

HOURLY_TIMESERIES = _earliest(
    CHART_CANDIDATES,
    _HOURLY_RULES,
    "coin_id, hour_timestamp",
    "coin_id, hour_timestamp, price_usd, market_cap_usd, volume_usd",
)

_TRENDING_RULES = (
    "trend_run_date IS NOT NULL AND coin_id IS NOT NULL AND coin_name IS NOT NULL "
    "AND trend_position >= 1"
)

TRENDING_COINS = _earliest(
    TRENDING_CANDIDATES,
    _TRENDING_RULES,
    "trend_run_date, coin_id",
    "trend_run_date, trend_position, coin_id, coin_name, coin_symbol, market_cap_rank, "
    "coin_price, price_change_24h_percent, pipeline_run_id",
)

_GLOBAL_RULES = (
    "stats_date IS NOT NULL AND stats_timestamp IS NOT NULL AND total_market_cap_usd > 0 "
    "AND (btc_dominance_pct IS NULL OR btc_dominance_pct BETWEEN 0 AND 100) "
    "AND (active_cryptos IS NULL OR active_cryptos >= 1)"
)

GLOBAL_STATS = _earliest(
    GLOBAL_CANDIDATES,
    _GLOBAL_RULES,
    "stats_date",
    "stats_date, stats_timestamp, total_market_cap_usd, total_volume_24h_usd, "
    "btc_dominance_pct, eth_dominance_pct, active_cryptos, market_cap_change_pct_24h, "
    "pipeline_run_id",
)

DAILY_MARKET_SUMMARY = f"""
SELECT snapshot_date AS summary_date, coin_id, name, symbol, current_price_usd, market_cap_usd,
       market_cap_rank, total_volume_24h_usd, high_24h_usd - low_24h_usd AS price_range_24h_usd,
       price_change_pct_24h,
       row_number() OVER (PARTITION BY snapshot_date
                          ORDER BY price_change_pct_24h DESC NULLS LAST, coin_id) <= 5 AS is_top5_gainer,
       row_number() OVER (PARTITION BY snapshot_date
                          ORDER BY price_change_pct_24h ASC NULLS FIRST, coin_id) <= 5 AS is_top5_loser,
       market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY snapshot_date) * 100 AS mkt_cap_share_pct,
       CASE WHEN ath_usd > 0 THEN (current_price_usd - ath_usd) / ath_usd * 100 END AS price_to_ath_pct,
       CASE WHEN total_supply > 0 THEN circulating_supply / total_supply * 100 END AS supply_utilisation_pct
FROM ({MARKET_SNAPSHOT})
"""

OHLC_ENRICHED = f"""
SELECT coin_id, ohlc_timestamp, ohlc_date, open_price, high_price, low_price, close_price,
       abs(close_price - open_price) AS candle_body, high_price - low_price AS candle_range,
       close_price > open_price AS is_bullish,
       CASE WHEN open_price > 0 THEN (close_price - open_price) / open_price * 100 END AS pct_change_in_period,
       avg(close_price) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp
            RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS rolling_7day_avg_close,
       avg(close_price) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp
            RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS rolling_30day_avg_close,
       CASE WHEN lag(close_price) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp) > 0
            THEN (close_price - lag(close_price) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp))
                 / lag(close_price) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp) * 100
       END AS daily_return_pct
FROM ({OHLC_HISTORY})
"""

TRENDING_ENRICHED = f"""
SELECT t.trend_run_date, t.trend_position, t.coin_id, t.coin_name, t.coin_symbol,
       t.market_cap_rank, t.coin_price, t.price_change_24h_percent,
       EXISTS (SELECT 1 FROM ({MARKET_SNAPSHOT}) s
               WHERE s.coin_id = t.coin_id AND s.snapshot_date = t.trend_run_date) AS is_also_top50
FROM ({TRENDING_COINS}) t
"""

GLOBAL_DAILY = f"""
SELECT stats_date, total_market_cap_usd, total_volume_24h_usd, btc_dominance_pct,
       eth_dominance_pct, 100 - btc_dominance_pct - eth_dominance_pct AS altcoin_dominance_pct,
       btc_dominance_pct + eth_dominance_pct AS btc_eth_combined_pct, active_cryptos,
       market_cap_change_pct_24h,
       CASE WHEN market_cap_change_pct_24h > 0 THEN 'Bullish' ELSE 'Bearish' END AS market_sentiment
FROM ({GLOBAL_STATS})
"""

KPI_MARKET_OVERVIEW = f"""
WITH s AS ({DAILY_MARKET_SUMMARY}),
     g AS (SELECT * FROM ({GLOBAL_DAILY}) ORDER BY stats_date DESC LIMIT 1)
SELECT s.coin_id, s.name AS coin_name, s.symbol, s.current_price_usd AS price_usd,
       s.market_cap_usd, s.market_cap_rank, s.total_volume_24h_usd AS volume_24h_usd,
       s.price_change_pct_24h, s.price_range_24h_usd, s.mkt_cap_share_pct, s.is_top5_gainer,
       s.is_top5_loser, s.price_to_ath_pct, s.summary_date AS snapshot_date,
       g.total_market_cap_usd AS global_market_cap_usd, g.btc_dominance_pct, g.market_sentiment
FROM s LEFT JOIN g ON TRUE
WHERE s.summary_date = (SELECT max(summary_date) FROM s)
"""

KPI_GAINERS_LOSERS = f"""
WITH s AS ({DAILY_MARKET_SUMMARY})
SELECT summary_date AS date, name AS coin_name, symbol, price_change_pct_24h,
       current_price_usd AS price_usd,
       CAST(rank() OVER (PARTITION BY summary_date ORDER BY price_change_pct_24h DESC NULLS LAST) AS INTEGER)
           AS gainer_rank_daily,
       CASE WHEN price_change_pct_24h > 0 THEN 'Gainer' WHEN price_change_pct_24h < 0 THEN 'Loser'
            ELSE 'Flat' END AS category,
       CASE WHEN is_top5_gainer THEN 'Top 5 Gainer' WHEN is_top5_loser THEN 'Top 5 Loser' END
           AS gainer_loser_badge
FROM s
WHERE summary_date >= (SELECT max(summary_date) FROM s) - INTERVAL 30 DAYS
"""

_LATEST_NAMES = f"""
SELECT coin_id, name AS latest_name FROM ({MARKET_SNAPSHOT}) m
WHERE snapshot_date = (SELECT max(snapshot_date) FROM ({MARKET_SNAPSHOT}))
"""

KPI_VOLATILITY = f"""
WITH e AS ({OHLC_ENRICHED}),
     r AS (SELECT * FROM e WHERE ohlc_date >= (SELECT max(ohlc_date) FROM e) - INTERVAL 90 DAYS),
     n AS ({_LATEST_NAMES})
SELECT r.coin_id, coalesce(n.latest_name, r.coin_id) AS coin_name, r.ohlc_date, r.close_price,
       r.rolling_7day_avg_close, r.rolling_30day_avg_close, r.candle_range, r.is_bullish,
       r.candle_body, r.daily_return_pct,
       stddev_samp(r.daily_return_pct) OVER (PARTITION BY r.coin_id ORDER BY r.ohlc_timestamp
                                             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(365)
           AS annualised_volatility_30d
FROM r LEFT JOIN n ON r.coin_id = n.coin_id
"""

KPI_TRENDING_WIDGET = f"""
WITH t AS ({TRENDING_ENRICHED})
SELECT trend_position AS trending_position, coin_name, coin_symbol AS symbol, market_cap_rank,
       coin_price, price_change_24h_percent, is_also_top50 AS is_in_top50,
       trend_run_date AS snapshot_date
FROM t WHERE trend_run_date = (SELECT max(trend_run_date) FROM t)
"""

KPI_PRICE_TRENDS = f"""
WITH h AS (SELECT *, avg(volume_usd) OVER (PARTITION BY coin_id ORDER BY hour_timestamp
                                           ROWS BETWEEN 168 PRECEDING AND CURRENT ROW) AS avg_volume_7d
           FROM ({HOURLY_TIMESERIES})),
     n AS ({_LATEST_NAMES}),
     g AS ({GLOBAL_DAILY})
SELECT h.coin_id, coalesce(n.latest_name, h.coin_id) AS coin_name, h.hour_timestamp, h.price_usd,
       h.volume_usd, h.market_cap_usd, h.avg_volume_7d, 2 * h.avg_volume_7d AS spike_threshold,
       CASE WHEN h.avg_volume_7d IS NULL OR h.avg_volume_7d <= 0 THEN false
            ELSE h.volume_usd > 2 * h.avg_volume_7d END AS is_volume_spike,
       g.total_market_cap_usd AS global_market_cap_usd, g.btc_dominance_pct, g.market_sentiment
FROM h LEFT JOIN n ON h.coin_id = n.coin_id
       LEFT JOIN g ON CAST(h.hour_timestamp AS DATE) = g.stats_date
"""

TOP_UNIVERSE = f"""
SELECT snapshot_date, coin_id, market_cap_usd, CAST(universe_rank AS INTEGER) AS universe_rank
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                   ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS universe_rank
      FROM ({MARKET_SNAPSHOT}))
WHERE universe_rank <= 50
"""

# --------------------------------------------------------------------------- reports

_BRONZE = ["coins_markets_raw", "ohlc_raw", "market_chart_raw", "trending_raw", "global_raw"]

QUALITY_REJECTS = f"""
SELECT source_file_path, bronze_loaded_at, CAST(element_pos AS INTEGER) AS element_pos, coin_id, rule
FROM (SELECT *, CASE
        WHEN coin_id IS NULL THEN 'missing_coin_id'
        WHEN snapshot_date IS NULL THEN 'missing_date'
        WHEN current_price_usd IS NULL OR current_price_usd <= 0 THEN 'price_not_positive'
        WHEN market_cap_usd IS NULL OR market_cap_usd <= 0 THEN 'cap_not_positive'
        WHEN price_change_pct_24h IS NOT NULL AND NOT (price_change_pct_24h BETWEEN -10000 AND 10000)
             THEN 'change_out_of_range' END AS rule
      FROM ({MARKETS_CANDIDATES}))
WHERE rule IS NOT NULL
"""


def _gate(table: str, candidates: str, rules: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE {rules}) AS rows_after FROM ({candidates})"""


DROP_RATE_GATE = f"""
SELECT table_name, rows_before, rows_after,
       CASE WHEN rows_before = 0 THEN 0.0 ELSE (rows_before - rows_after) / rows_before END AS drop_fraction,
       CASE WHEN rows_before = 0 THEN 0.0 ELSE (rows_before - rows_after) / rows_before END <= 0.40 AS passed
FROM ({_gate('market_snapshot', MARKETS_CANDIDATES, "coin_id IS NOT NULL AND snapshot_date IS NOT NULL AND current_price_usd > 0 AND market_cap_usd > 0 AND (price_change_pct_24h IS NULL OR price_change_pct_24h BETWEEN -10000 AND 10000)")}
      UNION ALL {_gate('ohlc_history', OHLC_CANDIDATES, "coin_id IS NOT NULL AND ohlc_timestamp IS NOT NULL AND ohlc_date IS NOT NULL AND open_price >= 0 AND close_price >= 0 AND (high_price IS NULL OR low_price IS NULL OR high_price >= low_price)")}
      UNION ALL {_gate('hourly_timeseries', CHART_CANDIDATES, "coin_id IS NOT NULL AND hour_timestamp IS NOT NULL AND price_usd > 0 AND (volume_usd IS NULL OR volume_usd >= 0)")}
      UNION ALL {_gate('trending_coins', TRENDING_CANDIDATES, "trend_run_date IS NOT NULL AND coin_id IS NOT NULL AND coin_name IS NOT NULL AND trend_position >= 1")}
      UNION ALL {_gate('global_stats', GLOBAL_CANDIDATES, "stats_date IS NOT NULL AND stats_timestamp IS NOT NULL AND total_market_cap_usd > 0 AND (btc_dominance_pct IS NULL OR btc_dominance_pct BETWEEN 0 AND 100) AND (active_cryptos IS NULL OR active_cryptos >= 1)")})
"""

READ_LATEST_BATCH = """
SELECT * FROM ohlc_raw WHERE bronze_loaded_at = (SELECT max(bronze_loaded_at) FROM ohlc_raw)
"""

READ_INCREMENTAL_BATCH = """
SELECT * FROM ohlc_raw
WHERE bronze_loaded_at > coalesce(
    (SELECT arg_max(last_processed_ts, updated_at) FROM bronze_watermarks
     WHERE source_table = 'ohlc_raw' AND last_processed_ts IS NOT NULL),
    TIMESTAMPTZ '0001-01-01 00:00:00+00')
"""

CURRENT_BOOKMARKS = """
SELECT s.source_table, b.last_processed_ts
FROM (VALUES ('coins_markets_raw'), ('ohlc_raw'), ('market_chart_raw'), ('trending_raw'), ('global_raw')) s(source_table)
LEFT JOIN (SELECT source_table, arg_max(last_processed_ts, updated_at) AS last_processed_ts
           FROM bronze_watermarks WHERE last_processed_ts IS NOT NULL GROUP BY source_table) b
  ON s.source_table = b.source_table
"""


def _health(t: str) -> str:
    if t == "trending_raw":
        empty = "coalesce(len(payload.coins) = 0, false)"
    elif t == "global_raw":
        empty = "false"
    elif t == "market_chart_raw":
        empty = "coalesce(len(payload.prices) = 0, false)"
    else:
        empty = "coalesce(len(payload) = 0, false)"
    return f"""SELECT '{t}' AS table_name, count(*) AS total_rows,
       count(DISTINCT source_file_path) AS distinct_files,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT source_file_path, bronze_loaded_at FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT source_file_path FROM {t} GROUP BY 1
                              HAVING count(DISTINCT bronze_loaded_at) >= 2)) AS reloaded_files,
       count(*) FILTER (WHERE pipeline_run_id IS NULL AND payload IS NULL) AS unreadable_rows,
       count(*) FILTER (WHERE pipeline_run_id IS NOT NULL AND payload IS NULL) AS null_payload_rows,
       count(*) FILTER (WHERE {empty}) AS empty_payload_rows
FROM {t}"""


BRONZE_HEALTH_REPORT = "\nUNION ALL\n".join(_health(t) for t in _BRONZE)

PENDING_LOAD_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, b.bookmark, max(r.bronze_loaded_at) AS latest_load,
       count(*) FILTER (WHERE b.bookmark IS NULL OR r.bronze_loaded_at > b.bookmark) AS pending_rows,
       count(DISTINCT r.bronze_loaded_at) FILTER (WHERE b.bookmark IS NULL OR r.bronze_loaded_at > b.bookmark)
           AS pending_batches,
       epoch_us(max(r.bronze_loaded_at) - b.bookmark) / 3.6e9 AS lag_hours
FROM {t} r, (SELECT (SELECT arg_max(last_processed_ts, updated_at) FROM bronze_watermarks
                     WHERE source_table = '{t}' AND last_processed_ts IS NOT NULL) AS bookmark) b
GROUP BY b.bookmark"""
    for t in _BRONZE
)

LATE_FILE_REPORT = f"""
WITH r AS ({" UNION ALL ".join(f"SELECT source_file_path, source_endpoint, ingestion_timestamp, bronze_loaded_at FROM {t}" for t in _BRONZE)}),
f AS (SELECT source_file_path, any_value(source_endpoint) AS source_endpoint,
             min({_iso('ingestion_timestamp')}) AS run_ts, min(bronze_loaded_at) AS first_load,
             count(DISTINCT bronze_loaded_at) AS loads
      FROM r WHERE ingestion_timestamp IS NOT NULL AND source_endpoint IS NOT NULL GROUP BY 1)
SELECT source_endpoint, CAST(run_ts AS DATE) AS run_date, count(*) AS files,
       count(*) FILTER (WHERE epoch_us(first_load AT TIME ZONE 'UTC' - run_ts) / 3.6e9 > 30) AS late_files,
       count(*) FILTER (WHERE loads >= 2) AS reloaded_files,
       max(epoch_us(first_load AT TIME ZONE 'UTC' - run_ts) / 3.6e9) AS max_delay_hours
FROM f GROUP BY 1, 2
"""

RUN_COVERAGE_REPORT = """
WITH m AS (SELECT * FROM coins_markets_raw WHERE payload IS NOT NULL),
runs AS (SELECT pipeline_run_id, min(ingestion_timestamp) AS run_ts FROM m GROUP BY 1),
listed AS (SELECT DISTINCT pipeline_run_id, unnest(payload).id AS coin_id FROM m),
o AS (SELECT DISTINCT pipeline_run_id, coin_id FROM ohlc_raw WHERE payload IS NOT NULL AND pipeline_run_id IS NOT NULL),
c AS (SELECT DISTINCT pipeline_run_id, coin_id FROM market_chart_raw WHERE payload IS NOT NULL AND pipeline_run_id IS NOT NULL)
SELECT r.pipeline_run_id, r.run_ts,
  (SELECT count(*) FROM listed l WHERE l.pipeline_run_id = r.pipeline_run_id AND l.coin_id IS NOT NULL) AS n_listed,
  (SELECT count(*) FROM o WHERE o.pipeline_run_id = r.pipeline_run_id AND o.coin_id IS NOT NULL) AS n_ohlc,
  (SELECT count(*) FROM c WHERE c.pipeline_run_id = r.pipeline_run_id AND c.coin_id IS NOT NULL) AS n_chart,
  coalesce((SELECT list(l.coin_id ORDER BY l.coin_id) FROM listed l WHERE l.pipeline_run_id = r.pipeline_run_id
            AND l.coin_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o WHERE o.pipeline_run_id = l.pipeline_run_id
            AND o.coin_id = l.coin_id)), []) AS missing_ohlc,
  coalesce((SELECT list(l.coin_id ORDER BY l.coin_id) FROM listed l WHERE l.pipeline_run_id = r.pipeline_run_id
            AND l.coin_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.pipeline_run_id = l.pipeline_run_id
            AND c.coin_id = l.coin_id)), []) AS missing_chart,
  EXISTS (SELECT 1 FROM trending_raw t WHERE t.pipeline_run_id = r.pipeline_run_id) AS has_trending,
  EXISTS (SELECT 1 FROM global_raw g WHERE g.pipeline_run_id = r.pipeline_run_id) AS has_global
FROM runs r
"""

LANDING_BACKLOG_REPORT = f"""
WITH loaded AS ({" UNION ".join(f"SELECT source_file_path FROM {t}" for t in _BRONZE)}),
f AS (SELECT *, regexp_extract(file_path, '/(coins_markets|ohlc|market_chart|trending|global)/', 1) AS feed,
             ends_with(file_path, '.json') AS is_json,
             file_path IN (SELECT source_file_path FROM loaded) AS is_loaded
      FROM landing_files)
SELECT feed, count(*) AS files, count(*) FILTER (WHERE is_json) AS json_files,
       count(*) FILTER (WHERE is_json AND length(body) = 0) AS empty_files,
       count(*) FILTER (WHERE is_json AND length(body) > 0 AND NOT is_loaded) AS pending_files,
       count(*) FILTER (WHERE is_json AND length(body) > 0
                        AND NOT coalesce(json_valid(regexp_replace(body, '\\bNaN\\b', 'null', 'g'))
                                         AND starts_with(trim(body), '{{'), false)) AS unparseable_files,
       min(landed_at) FILTER (WHERE is_json AND length(body) > 0 AND NOT is_loaded) AS oldest_pending
FROM f WHERE feed <> '' GROUP BY feed
"""

SYMBOL_COLLISIONS = f"""
SELECT trim(symbol) AS symbol, count(DISTINCT coin_id) AS n_coins, list(DISTINCT coin_id ORDER BY coin_id) AS coin_ids
FROM ({MARKET_SNAPSHOT}) WHERE symbol IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT coin_id) >= 2
"""

COIN_DIRECTORY = f"""
SELECT coin_id, arg_max(name, snapshot_date) AS name, arg_max(symbol, snapshot_date) AS symbol,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days_listed,
       min(market_cap_rank) AS best_rank, arg_max(market_cap_usd, snapshot_date) AS latest_market_cap_usd
FROM ({MARKET_SNAPSHOT}) GROUP BY coin_id
"""

MARKET_BREADTH_DAILY = f"""
SELECT snapshot_date, count(*) AS n_coins,
       count(*) FILTER (WHERE price_change_pct_24h > 0) AS n_gainers,
       count(*) FILTER (WHERE price_change_pct_24h < 0) AS n_losers,
       count(*) FILTER (WHERE price_change_pct_24h = 0 OR price_change_pct_24h IS NULL) AS n_flat,
       CASE WHEN count(*) FILTER (WHERE price_change_pct_24h < 0) > 0 THEN
            count(*) FILTER (WHERE price_change_pct_24h > 0) / count(*) FILTER (WHERE price_change_pct_24h < 0)
       END AS advance_decline_ratio,
       CAST(sum(market_cap_usd) AS BIGINT) AS total_market_cap_usd
FROM ({MARKET_SNAPSHOT}) GROUP BY 1
"""

TRENDING_FREQUENCY = f"""
SELECT coin_id, count(DISTINCT trend_run_date) AS days_trending, min(trend_run_date) AS first_date,
       max(trend_run_date) AS last_date, min(trend_position) AS best_position,
       avg(trend_position) AS avg_position,
       count(DISTINCT trend_run_date) FILTER (WHERE trend_position = 1) AS days_top1
FROM ({TRENDING_COINS}) GROUP BY 1
"""

TRENDING_NEW_ENTRANTS = f"""
WITH t AS ({TRENDING_COINS}),
d AS (SELECT trend_run_date, lag(trend_run_date) OVER (ORDER BY trend_run_date) AS prev_date
      FROM (SELECT DISTINCT trend_run_date FROM t))
SELECT t.trend_run_date, t.coin_id, t.trend_position, d.prev_date
FROM t JOIN d USING (trend_run_date)
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM t p WHERE p.trend_run_date = d.prev_date AND p.coin_id = t.coin_id)
"""

# --------------------------------------------------------------------------- analytics

DAILY_CANDLES_FROM_HOURLY = f"""
SELECT coin_id, CAST(hour_timestamp AS DATE) AS day, arg_min(price_usd, hour_timestamp) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       arg_max(price_usd, hour_timestamp) AS close_price, count(*) AS n_points,
       (array_agg(volume_usd ORDER BY hour_timestamp DESC))[1] AS last_volume_24h
FROM ({HOURLY_TIMESERIES}) GROUP BY 1, 2
"""

HOURLY_ALIGNED_SERIES = f"""
SELECT coin_id, date_trunc('hour', hour_timestamp) AS hour, min(hour_timestamp) AS source_ts,
       arg_min(price_usd, hour_timestamp) AS price_usd,
       (array_agg(market_cap_usd ORDER BY hour_timestamp))[1] AS market_cap_usd,
       (array_agg(volume_usd ORDER BY hour_timestamp))[1] AS volume_usd, count(*) AS n_points
FROM ({HOURLY_TIMESERIES}) GROUP BY 1, 2
"""

HOURLY_GAP_REPORT = f"""
SELECT coin_id, min(date_trunc('hour', hour_timestamp)) AS first_hour,
       max(date_trunc('hour', hour_timestamp)) AS last_hour,
       CAST(epoch(max(date_trunc('hour', hour_timestamp)) - min(date_trunc('hour', hour_timestamp))) / 3600 + 1 AS BIGINT)
           AS expected_hours,
       count(DISTINCT date_trunc('hour', hour_timestamp)) AS present_hours,
       CAST(epoch(max(date_trunc('hour', hour_timestamp)) - min(date_trunc('hour', hour_timestamp))) / 3600 + 1 AS BIGINT)
           - count(DISTINCT date_trunc('hour', hour_timestamp)) AS missing_hours
FROM ({HOURLY_TIMESERIES}) GROUP BY 1
"""

MAX_DRAWDOWN = f"""
WITH c AS (SELECT coin_id, ohlc_timestamp, close_price,
                  max(close_price) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
           FROM ({OHLC_HISTORY}) WHERE close_price > 0),
d AS (SELECT *, (1 - close_price / peak) * 100 AS dd FROM c),
w AS (SELECT coin_id, max(dd) AS max_drawdown_pct, count(*) AS n_candles,
             arg_min(ohlc_timestamp, (-dd, ohlc_timestamp)) AS trough_ts,
             arg_min(peak, (-dd, ohlc_timestamp)) AS trough_peak FROM d GROUP BY 1)
SELECT w.coin_id, w.max_drawdown_pct,
       (SELECT min(d.ohlc_timestamp) FROM d WHERE d.coin_id = w.coin_id AND d.ohlc_timestamp <= w.trough_ts
        AND d.close_price = w.trough_peak) AS peak_ts,
       w.trough_ts, w.n_candles
FROM w
"""

BULLISH_STREAKS = f"""
WITH c AS (SELECT coin_id, ohlc_timestamp, coalesce(close_price > open_price, false) AS bull FROM ({OHLC_HISTORY})),
g AS (SELECT *, sum(CASE WHEN bull THEN 0 ELSE 1 END) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM c),
r AS (SELECT coin_id, run, count(*) AS len, min(ohlc_timestamp) AS s, max(ohlc_timestamp) AS e
      FROM g WHERE bull GROUP BY 1, 2)
SELECT coin_id, CAST(arg_min(len, (-len, s)) AS INTEGER) AS longest_streak,
       arg_min(s, (-len, s)) AS streak_start, arg_min(e, (-len, s)) AS streak_end, count(*) AS n_streaks
FROM r GROUP BY 1
"""

PRICE_OUTLIER_FLAGS = f"""
WITH h AS (SELECT coin_id, hour_timestamp, price_usd,
                  count(*) OVER w AS n_rows, avg(price_usd) OVER w AS mean_24,
                  stddev_samp(price_usd) OVER w AS std_24
           FROM ({HOURLY_TIMESERIES})
           WINDOW w AS (PARTITION BY coin_id ORDER BY hour_timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT coin_id, hour_timestamp, price_usd, mean_24, std_24, (price_usd - mean_24) / std_24 AS z_score
FROM h WHERE n_rows = 24 AND std_24 > 0 AND abs((price_usd - mean_24) / std_24) > 4
"""

PRICE_CROSS_CHECK = f"""
WITH s AS ({MARKET_SNAPSHOT}), h AS ({HOURLY_TIMESERIES}),
m AS (SELECT s.coin_id, s.snapshot_date, arg_max(h.hour_timestamp, h.hour_timestamp) AS hourly_ts,
             arg_max(h.price_usd, h.hour_timestamp) AS hourly_price
      FROM s JOIN h ON h.coin_id = s.coin_id AND h.hour_timestamp <= s.snapshot_timestamp
                   AND h.hour_timestamp >= s.snapshot_timestamp - INTERVAL 2 HOURS
      GROUP BY 1, 2)
SELECT s.coin_id, s.snapshot_date, s.current_price_usd AS snapshot_price, m.hourly_ts, m.hourly_price,
       (s.current_price_usd - m.hourly_price) / m.hourly_price * 100 AS gap_pct
FROM s LEFT JOIN m USING (coin_id, snapshot_date)
"""

CANDLE_HOURLY_CONSISTENCY = f"""
WITH c AS ({OHLC_HISTORY}), h AS ({HOURLY_TIMESERIES})
SELECT c.coin_id, c.ohlc_timestamp, count(h.coin_id) AS n_points,
       count(*) FILTER (WHERE h.price_usd < c.low_price) AS n_below,
       count(*) FILTER (WHERE h.price_usd > c.high_price) AS n_above
FROM c LEFT JOIN h ON h.coin_id = c.coin_id AND h.hour_timestamp > c.ohlc_timestamp - INTERVAL 4 HOURS
                  AND h.hour_timestamp <= c.ohlc_timestamp
GROUP BY 1, 2
"""

FETCH_REVISION_CONFLICTS = f"""
SELECT coin_id, hour_timestamp, count(DISTINCT source_file_path) AS n_files, count(DISTINCT price_usd) AS n_prices,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       arg_min(source_file_path, (bronze_loaded_at, ingest_ts, source_file_path, element_pos)) AS kept_file
FROM ({CHART_CANDIDATES})
WHERE coin_id IS NOT NULL AND hour_timestamp IS NOT NULL AND price_usd > 0 AND (volume_usd IS NULL OR volume_usd >= 0)
GROUP BY 1, 2 HAVING count(DISTINCT source_file_path) >= 2 AND count(DISTINCT price_usd) >= 2
"""

MOVERS_WITH_VOLUME_SPIKES = f"""
WITH s AS ({DAILY_MARKET_SUMMARY}), p AS ({KPI_PRICE_TRENDS}),
sp AS (SELECT coin_id, CAST(hour_timestamp AS DATE) AS summary_date, count(*) AS spike_hours,
              max(volume_usd / avg_volume_7d) AS max_volume_ratio
       FROM p WHERE is_volume_spike GROUP BY 1, 2)
SELECT s.summary_date, s.coin_id, s.price_change_pct_24h,
       CASE WHEN s.is_top5_gainer AND s.is_top5_loser THEN 'both' WHEN s.is_top5_gainer THEN 'gainer'
            ELSE 'loser' END AS mover,
       sp.spike_hours, sp.max_volume_ratio
FROM s JOIN sp USING (coin_id, summary_date)
WHERE s.is_top5_gainer OR s.is_top5_loser
"""

COIN_RETURN_CORRELATION = f"""
WITH c AS ({DAILY_CANDLES_FROM_HOURLY}),
r AS (SELECT coin_id, day, close_price / lag(close_price) OVER w - 1 AS ret, day - lag(day) OVER w AS gap
      FROM c WINDOW w AS (PARTITION BY coin_id ORDER BY day)),
rr AS (SELECT coin_id, day, ret FROM r WHERE gap = 1 AND ret IS NOT NULL)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS n_days, corr(a.ret, b.ret) AS correlation
FROM rr a JOIN rr b ON a.day = b.day AND a.coin_id < b.coin_id
GROUP BY 1, 2 HAVING count(*) >= 20 AND var_pop(a.ret) > 0 AND var_pop(b.ret) > 0
"""

STABLECOIN_PEG_DEVIATION = f"""
WITH h AS ({HOURLY_TIMESERIES}),
p AS (SELECT coin_id FROM h GROUP BY 1 HAVING abs(median(price_usd) - 1.0) <= 0.02),
s AS (SELECT h.coin_id, hour_timestamp, price_usd, abs(price_usd - 1.0) > 0.005 AS off FROM h JOIN p USING (coin_id)),
r AS (SELECT *, sum(CASE WHEN off THEN 0 ELSE 1 END) OVER (PARTITION BY coin_id ORDER BY hour_timestamp
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT coin_id, min(hour_timestamp) AS episode_start, max(hour_timestamp) AS episode_end, count(*) AS n_points,
       arg_max((price_usd - 1) * 100, (abs((price_usd - 1) * 100), hour_timestamp)) AS worst_deviation_pct
FROM r WHERE off GROUP BY coin_id, run
"""

DOMINANCE_TREND_DAILY = f"""
WITH g AS ({GLOBAL_DAILY}),
     b AS (SELECT *, (SELECT max(h.stats_date) FROM g h WHERE h.stats_date <= g.stats_date - 1) AS prev_date,
                  (SELECT max(h.stats_date) FROM g h WHERE h.stats_date <= g.stats_date - 7) AS week_date FROM g),
     c AS (SELECT b.stats_date, b.btc_dominance_pct, b.eth_dominance_pct, b.altcoin_dominance_pct, b.prev_date, b.week_date,
                  b.btc_dominance_pct - d.btc_dominance_pct AS btc_change_1d,
                  b.eth_dominance_pct - d.eth_dominance_pct AS eth_change_1d,
                  b.altcoin_dominance_pct - d.altcoin_dominance_pct AS altcoin_change_1d,
                  b.btc_dominance_pct - w.btc_dominance_pct AS btc_change_7d,
                  b.eth_dominance_pct - w.eth_dominance_pct AS eth_change_7d
           FROM b LEFT JOIN g d ON d.stats_date = b.prev_date LEFT JOIN g w ON w.stats_date = b.week_date)
SELECT *, CASE WHEN altcoin_change_1d IS NOT NULL
               THEN row_number() OVER (ORDER BY abs(altcoin_change_1d) DESC NULLS LAST, stats_date) END AS altcoin_move_rank
FROM c
"""

LISTING_CHURN_DAILY = f"""
WITH l AS (SELECT CAST(ingest_ts AS DATE) AS day, coin_id, min(market_cap_rank) AS rank FROM ({MARKETS_CANDIDATES})
           WHERE ingest_ts IS NOT NULL AND coin_id IS NOT NULL GROUP BY ALL),
     d AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM l))
SELECT d.day AS run_date, l.coin_id, 'entered' AS event, l.rank, d.prev AS prev_run_date
FROM d JOIN l ON l.day = d.day
WHERE d.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l o WHERE o.day = d.prev AND o.coin_id = l.coin_id)
UNION ALL
SELECT d.day, l.coin_id, 'left', l.rank, d.prev
FROM d JOIN l ON l.day = d.prev
WHERE NOT EXISTS (SELECT 1 FROM l o WHERE o.day = d.day AND o.coin_id = l.coin_id)
"""

CAP_WEIGHTED_INDEX = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC, coin_id) AS place
           FROM ({MARKET_SNAPSHOT})),
     d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
           FROM (SELECT DISTINCT snapshot_date FROM s)),
     r AS (SELECT d.snapshot_date, d.prev_date, count(h.coin_id) AS held, count(n.coin_id) AS priced,
                  sum((n.current_price_usd / h.current_price_usd - 1) * 100 * h.market_cap_usd)
                    / sum(CASE WHEN n.coin_id IS NOT NULL THEN h.market_cap_usd END) AS change
           FROM d LEFT JOIN s h ON h.snapshot_date = d.prev_date AND h.place <= 50
                LEFT JOIN s n ON n.snapshot_date = d.snapshot_date AND n.coin_id = h.coin_id
           GROUP BY ALL)
SELECT snapshot_date, prev_date, held, priced,
       CASE WHEN prev_date IS NOT NULL THEN coalesce(change, 0) END AS index_return_pct,
       100 * exp(sum(ln(1 + coalesce(change, 0) / 100)) OVER (ORDER BY snapshot_date)) AS index_level
FROM r
"""

TRENDING_EVENT_STUDY = f"""
WITH c AS ({DAILY_CANDLES_FROM_HOURLY}), h AS (SELECT unnest([1, 3, 7, 14]) AS horizon_days),
     r AS (SELECT h.horizon_days, a.coin_id, CAST(a.day AS DATE) AS day, (b.close_price - a.close_price) / a.close_price * 100 AS gain
           FROM h, c a JOIN c b ON b.coin_id = a.coin_id AND b.day = a.day + h.horizon_days),
     m AS (SELECT horizon_days, day, avg(gain) AS market FROM r GROUP BY ALL),
     e AS (SELECT r.horizon_days, r.gain, m.market FROM ({TRENDING_COINS}) t
           JOIN r ON r.coin_id = t.coin_id AND r.day = t.trend_run_date JOIN m ON m.day = r.day AND m.horizon_days = r.horizon_days)
SELECT h.horizon_days, count(e.gain) AS events, avg(e.gain) AS mean_return_pct, avg(e.market) AS mean_market_pct,
       count(*) FILTER (WHERE e.gain > e.market) AS beat_market
FROM h LEFT JOIN e ON e.horizon_days = h.horizon_days GROUP BY ALL
"""

RESTATE_OPEN_CANDLES = f"""
WITH c AS (SELECT *, ohlc_timestamp < max(ohlc_timestamp) OVER (PARTITION BY source_file_path, bronze_loaded_at) AS finished
           FROM ({OHLC_CANDIDATES})),
     k AS (SELECT * FROM c WHERE {_OHLC_RULES}),
     o AS (SELECT *, row_number() OVER (PARTITION BY coin_id, ohlc_timestamp ORDER BY {_ORDER}) AS n FROM k),
     b AS (SELECT *, row_number() OVER (PARTITION BY coin_id, ohlc_timestamp
                                        ORDER BY finished DESC, CASE WHEN finished THEN n ELSE -n END) AS best FROM o)
SELECT b.coin_id, b.ohlc_timestamp, b.open_price, b.high_price, b.low_price, b.close_price, b.finished AS is_finished,
       (b.open_price, b.high_price, b.low_price, b.close_price)
         IS DISTINCT FROM (f.open_price, f.high_price, f.low_price, f.close_price) AS was_restated
FROM b JOIN o f ON f.coin_id = b.coin_id AND f.ohlc_timestamp = b.ohlc_timestamp AND f.n = 1
WHERE b.best = 1
"""

_STORED = _earliest(
    MARKETS_CANDIDATES, _MARKET_RULES, "coin_id, snapshot_date",
    "coin_id, snapshot_date, market_cap_usd, bronze_loaded_at, coalesce(price_change_pct_24h, -100000) AS change",
)

GOLD_FREEZE_AUDIT = f"""
WITH s AS ({_STORED}),
     p AS (SELECT a.snapshot_date, a.coin_id, a.bronze_loaded_at AS stored_at, min(b.bronze_loaded_at) AS first_batch,
                  count(*) FILTER (WHERE known AND above) < 5 AS gainer, count(*) FILTER (WHERE above) < 5 AS last_gainer,
                  count(*) FILTER (WHERE known AND below) < 5 AS loser, count(*) FILTER (WHERE below) < 5 AS last_loser,
                  a.market_cap_usd / sum(b.market_cap_usd) FILTER (WHERE known) * 100 AS share,
                  a.market_cap_usd / sum(b.market_cap_usd) * 100 AS last_share
           FROM s a JOIN (SELECT * FROM s) b ON b.snapshot_date = a.snapshot_date,
                LATERAL (SELECT b.bronze_loaded_at <= a.bronze_loaded_at AS known,
                                b.change > a.change OR (b.change = a.change AND b.coin_id < a.coin_id) AS above,
                                b.change < a.change OR (b.change = a.change AND b.coin_id < a.coin_id) AS below)
           GROUP BY a.snapshot_date, a.coin_id, a.bronze_loaded_at, a.market_cap_usd)
SELECT snapshot_date AS summary_date, count(*) AS coins, count(*) FILTER (WHERE stored_at > first_batch) AS late_coins,
       count(*) FILTER (WHERE gainer) AS stored_gainers, count(*) FILTER (WHERE loser) AS stored_losers,
       sum(share) AS stored_share_pct,
       count(*) FILTER (WHERE gainer <> last_gainer OR loser <> last_loser
                        OR abs(share - last_share) > 1e-6 * last_share) AS stale_rows
FROM p GROUP BY ALL
"""

COIN_RISK_PROFILE = f"""
WITH c AS ({DAILY_CANDLES_FROM_HOURLY}),
     r AS (SELECT a.coin_id, a.day, (a.close_price / b.close_price - 1) * 100 AS r FROM c a JOIN c b ON b.coin_id = a.coin_id AND b.day = a.day - 1),
     m AS (SELECT day, avg(r) AS m FROM r GROUP BY day),
     k AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY r) AS i, count(*) OVER (PARTITION BY coin_id) AS n FROM r JOIN m USING (day))
SELECT coin_id, count(*) AS n_days, CASE WHEN count(*) > 1 THEN covar_pop(r, m) / nullif(var_pop(m), 0) END AS beta,
       max(r) FILTER (WHERE i <= ceil(n / 20.0)) AS value_at_risk_pct, avg(r) FILTER (WHERE i <= ceil(n / 20.0)) AS expected_shortfall_pct,
       avg(r) / nullif(stddev_samp(r), 0) * sqrt(365) AS sharpe_ratio
FROM k GROUP BY coin_id
"""

MOMENTUM_BACKTEST = f"""
WITH c AS ({DAILY_CANDLES_FROM_HOURLY}),
     e AS (SELECT a.coin_id, a.day, a.close_price / b.close_price - 1 AS past, arg_max(s.close_price, s.day) / a.close_price - 1 AS next
           FROM c a JOIN c b ON b.coin_id = a.coin_id AND b.day = a.day - 7 JOIN c s ON s.coin_id = a.coin_id AND s.day BETWEEN a.day AND a.day + 7
           WHERE isodow(a.day) = 1 GROUP BY a.coin_id, a.day, a.close_price, b.close_price),
     k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY past DESC, coin_id) AS i, ceil(count(*) OVER (PARTITION BY day) / 5.0) AS held FROM e),
     w AS (SELECT day AS week_start, count(*) AS eligible, CAST(max(held) AS BIGINT) AS held,
                  avg(next) FILTER (WHERE i <= held) * 100 AS strategy_return_pct, avg(next) * 100 AS market_return_pct FROM k GROUP BY day)
SELECT *, 100 * product(1 + strategy_return_pct / 100) OVER (ORDER BY week_start) AS strategy_level,
       100 * product(1 + market_return_pct / 100) OVER (ORDER BY week_start) AS market_level
FROM w
"""

_POINTS = _earliest(
    CHART_CANDIDATES,
    _HOURLY_RULES,
    "coin_id, hour_timestamp", "coin_id, hour_timestamp AS ts, price_usd AS price, bronze_loaded_at AS known",
)

POINT_IN_TIME_FEATURES = f"""
WITH h AS ({_POINTS}),
     s AS (SELECT l.as_of, h.coin_id, max(ts) AS last_ts, arg_max(price, ts) AS last_price
           FROM (SELECT DISTINCT bronze_loaded_at AS as_of FROM market_chart_raw) l JOIN h ON h.known <= l.as_of GROUP BY ALL),
     w AS (SELECT s.as_of, s.coin_id, arg_max(price, ts) AS p FROM s JOIN h ON h.coin_id = s.coin_id AND h.known <= s.as_of
           AND h.ts BETWEEN s.last_ts - INTERVAL 8 DAY AND s.last_ts - INTERVAL 7 DAY GROUP BY ALL),
     d AS (SELECT s.as_of, s.coin_id, arg_min(price, ts) AS q FROM s JOIN h ON h.coin_id = s.coin_id
           AND h.ts >= s.last_ts + INTERVAL 24 HOUR AND h.ts < s.last_ts + INTERVAL 25 HOUR GROUP BY ALL)
SELECT as_of, coin_id, last_ts, last_price, (epoch(as_of) - epoch(last_ts)) / 3600 AS age_hours,
       (last_price / p - 1) * 100 AS return_7d_pct, (q / last_price - 1) * 100 AS next_day_return_pct
FROM s LEFT JOIN w USING (as_of, coin_id) LEFT JOIN d USING (as_of, coin_id)
"""


def _profile(table: str, items: str, fields: str) -> str:
    number = f"{_num('v')} IS NOT NULL"
    return "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, schema_version, '{field}' AS field, count(i) AS items, count(v) AS filled,
       count(*) FILTER (WHERE v = '') AS empty, count(*) FILTER (WHERE {number}) AS numeric
FROM (SELECT schema_version, i, i.{field} AS v FROM
      (SELECT *, row_number() OVER (PARTITION BY source_file_path ORDER BY bronze_loaded_at) AS n FROM {table}) f
      LEFT JOIN LATERAL (SELECT unnest({items}) AS i) ON true WHERE n = 1 AND payload IS NOT NULL) GROUP BY ALL""" for field in fields.split())


PAYLOAD_FIELD_PROFILE = "\nUNION ALL\n".join([
    _profile("coins_markets_raw", "f.payload", (
        "id symbol name last_updated current_price market_cap market_cap_rank total_volume high_24h low_24h price_change_24h "
        "price_change_percentage_24h circulating_supply total_supply ath ath_date fully_diluted_valuation"
    )),
    _profile("trending_raw", "f.payload.coins", (
        "item.id item.name item.symbol item.slug item.score item.market_cap_rank item.data.price item.data.price_change_percentage_24h.usd"
    )),
    _profile("global_raw", "[f.payload]", (
        "data.updated_at data.active_cryptocurrencies data.markets data.total_market_cap.usd data.total_market_cap.eur data.total_volume.usd "
        "data.total_volume.eur data.market_cap_percentage.btc data.market_cap_percentage.eth data.market_cap_percentage.usdt "
        "data.market_cap_change_percentage_24h_usd"
    )),
])


def _retracted(table: str, candidates: str, rules: str, keys: str, coin: str, time: str, value: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {coin} AS coin_id, CAST({time} AS TIMESTAMP) AS row_time,
       CASE WHEN count(*) FILTER (WHERE NOT faulty) = 0 THEN 'removed' ELSE 'replaced' END AS action,
       max({value}) FILTER (WHERE n = 1) AS old_value, max({value}) FILTER (WHERE NOT faulty AND m = 1) AS new_value
FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {_ORDER}) AS n, row_number() OVER (PARTITION BY {keys}, faulty ORDER BY {_ORDER}) AS m
      FROM (SELECT c.*, coalesce(c.pipeline_run_id = f.id, false) AS faulty FROM ({candidates}) c,
                   (SELECT arg_min(pipeline_run_id, (ran, pipeline_run_id)) AS id
                    FROM (SELECT pipeline_run_id, {_iso('ingestion_timestamp')} AS ran FROM coins_markets_raw) WHERE ran IS NOT NULL AND pipeline_run_id IS NOT NULL) f)
      WHERE {rules})
GROUP BY {keys} HAVING bool_or(faulty AND n = 1)"""


RETRACT_RUN = "\nUNION ALL\n".join([
    _retracted("market_snapshot", MARKETS_CANDIDATES, _MARKET_RULES, "coin_id, snapshot_date", "coin_id", "snapshot_date", "current_price_usd"),
    _retracted("ohlc_history", OHLC_CANDIDATES, _OHLC_RULES, "coin_id, ohlc_timestamp", "coin_id", "ohlc_timestamp", "close_price"),
    _retracted("hourly_timeseries", CHART_CANDIDATES, _HOURLY_RULES, "coin_id, hour_timestamp", "coin_id", "hour_timestamp", "price_usd"),
    _retracted("trending_coins", TRENDING_CANDIDATES, _TRENDING_RULES, "trend_run_date, coin_id", "coin_id", "trend_run_date", "coin_price"),
    _retracted("global_stats", GLOBAL_CANDIDATES, _GLOBAL_RULES, "stats_date", "NULL", "stats_date", "total_market_cap_usd"),
])
