"""Table names, feed schemas, table contracts and natural keys."""

from __future__ import annotations

from pyspark.sql import types as T

# The five feeds the poller lands, and the bronze table each one is loaded into.
FEEDS = ["coins_markets", "ohlc", "market_chart", "trending", "global"]
BRONZE_TABLE = {feed: f"{feed}_raw" for feed in FEEDS}
BRONZE_TABLES = [BRONZE_TABLE[f] for f in FEEDS]

# Silver table fed by each bronze table.
SILVER_OF = {
    "coins_markets_raw": "market_snapshot",
    "ohlc_raw": "ohlc_history",
    "market_chart_raw": "hourly_timeseries",
    "trending_raw": "trending_coins",
    "global_raw": "global_stats",
}

# Envelope fields written by the poller, and the audit columns added at bronze load.
ENVELOPE_COLUMNS = [
    "ingestion_timestamp",
    "pipeline_run_id",
    "source_endpoint",
    "top_n_coins_config",
    "schema_version",
]
AUDIT_COLUMNS = ["bronze_loaded_at", "source_file_path", "source_file_name"]
# Columns every bronze table must carry to pass validation.
BRONZE_REQUIRED = [
    "pipeline_run_id",
    "ingestion_timestamp",
    "source_endpoint",
    "bronze_loaded_at",
    "source_file_path",
    "source_file_name",
]

_S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


_PAIRS = T.ArrayType(T.ArrayType(_S))

# Payload types with every numeric leaf kept as text, so one bad value never nulls a payload.
PAYLOAD_TYPES: dict[str, T.DataType] = {
    "coins_markets": T.ArrayType(
        _struct(
            "id", "symbol", "name", "last_updated", "current_price", "market_cap",
            "market_cap_rank", "total_volume", "high_24h", "low_24h", "price_change_24h",
            "price_change_percentage_24h", "circulating_supply", "total_supply", "ath",
            "ath_date", "fully_diluted_valuation",
        )
    ),
    "ohlc": _PAIRS,
    "market_chart": T.StructType(
        [T.StructField(n, _PAIRS) for n in ("prices", "market_caps", "total_volumes")]
    ),
    "trending": T.StructType(
        [
            T.StructField(
                "coins",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField(
                                "item",
                                T.StructType(
                                    [T.StructField(n, _S) for n in
                                     ("id", "name", "symbol", "slug", "score", "market_cap_rank")]
                                    + [
                                        T.StructField(
                                            "data",
                                            T.StructType(
                                                [
                                                    T.StructField("price", _S),
                                                    T.StructField(
                                                        "price_change_percentage_24h",
                                                        _struct("usd"),
                                                    ),
                                                ]
                                            ),
                                        )
                                    ]
                                ),
                            )
                        ]
                    )
                ),
            )
        ]
    ),
    "global": T.StructType(
        [
            T.StructField(
                "data",
                T.StructType(
                    [
                        T.StructField("updated_at", _S),
                        T.StructField("active_cryptocurrencies", _S),
                        T.StructField("markets", _S),
                        T.StructField("total_market_cap", _struct("usd", "eur")),
                        T.StructField("total_volume", _struct("usd", "eur")),
                        T.StructField("market_cap_percentage", _struct("btc", "eth", "usdt")),
                        T.StructField("market_cap_change_percentage_24h_usd", _S),
                    ]
                ),
            )
        ]
    ),
}

PER_COIN_FEEDS = {"ohlc", "market_chart"}


def envelope_schema(feed: str) -> T.StructType:
    """Schema of one landed JSON document of ``feed``."""
    fields = [
        T.StructField("ingestion_timestamp", _S),
        T.StructField("pipeline_run_id", _S),
        T.StructField("source_endpoint", _S),
        T.StructField("top_n_coins_config", T.LongType()),
        T.StructField("schema_version", _S),
    ]
    if feed in PER_COIN_FEEDS:
        fields.append(T.StructField("coin_id", _S))
    fields.append(T.StructField("payload", PAYLOAD_TYPES[feed]))
    return T.StructType(fields)


def bronze_schema(feed: str) -> T.StructType:
    """Column order of a bronze table: file path, envelope, payload, load audit columns."""
    env = envelope_schema(feed)
    return T.StructType(
        [T.StructField("source_file_path", _S)]
        + list(env.fields)
        + [
            T.StructField("bronze_loaded_at", T.TimestampType()),
            T.StructField("source_file_name", _S),
        ]
    )


# Silver, gold and KPI table contracts: ordered columns with types, and natural keys.
SILVER_COLUMNS: dict[str, str] = {
    "market_snapshot": (
        "coin_id STRING, symbol STRING, name STRING, snapshot_date DATE, "
        "snapshot_timestamp TIMESTAMP, current_price_usd DOUBLE, market_cap_usd BIGINT, "
        "market_cap_rank INT, total_volume_24h_usd BIGINT, high_24h_usd DOUBLE, "
        "low_24h_usd DOUBLE, price_change_24h_usd DOUBLE, price_change_pct_24h DOUBLE, "
        "circulating_supply DOUBLE, total_supply DOUBLE, ath_usd DOUBLE, ath_date DATE, "
        "pipeline_run_id STRING, silver_processed_timestamp TIMESTAMP"
    ),
    "ohlc_history": (
        "coin_id STRING, ohlc_timestamp TIMESTAMP, ohlc_date DATE, open_price DOUBLE, "
        "high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, pipeline_run_id STRING, "
        "silver_processed_timestamp TIMESTAMP"
    ),
    "hourly_timeseries": (
        "coin_id STRING, hour_timestamp TIMESTAMP, price_usd DOUBLE, market_cap_usd BIGINT, "
        "volume_usd BIGINT, silver_processed_timestamp TIMESTAMP"
    ),
    "trending_coins": (
        "trend_run_date DATE, trend_position INT, coin_id STRING, coin_name STRING, "
        "coin_symbol STRING, market_cap_rank INT, coin_price DOUBLE, "
        "price_change_24h_percent DOUBLE, pipeline_run_id STRING, "
        "silver_processed_timestamp TIMESTAMP"
    ),
    "global_stats": (
        "stats_date DATE, stats_timestamp TIMESTAMP, total_market_cap_usd DOUBLE, "
        "total_volume_24h_usd DOUBLE, btc_dominance_pct DOUBLE, eth_dominance_pct DOUBLE, "
        "active_cryptos INT, market_cap_change_pct_24h DOUBLE, pipeline_run_id STRING, "
        "silver_processed_timestamp TIMESTAMP"
    ),
}

SILVER_KEYS: dict[str, list[str]] = {
    "market_snapshot": ["coin_id", "snapshot_date"],
    "ohlc_history": ["coin_id", "ohlc_timestamp"],
    "hourly_timeseries": ["coin_id", "hour_timestamp"],
    "trending_coins": ["trend_run_date", "coin_id"],
    "global_stats": ["stats_date"],
}

GOLD_KEYS: dict[str, list[str]] = {
    "daily_market_summary": ["coin_id", "summary_date"],
    "ohlc_enriched": ["coin_id", "ohlc_timestamp"],
    "trending_enriched": ["trend_run_date", "coin_id"],
    "global_daily": ["stats_date"],
}


def column_names(ddl: str) -> list[str]:
    """Column names of a ``name TYPE, ...`` contract string."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]
