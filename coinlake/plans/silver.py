"""Bronze → silver: flatten envelopes, type text leaves, clean, gate, deduplicate, merge.

Each feed has a *candidates* function that turns bronze rows into one typed row per payload
element, keeping lineage (file, load instant, position) and the load order used to pick the
earliest copy of a key.  Everything is narrow (``posexplode`` and projections) until the
deduplication, the one shuffle of a silver load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import (
    epoch_ms_to_ts,
    epoch_s_to_ts,
    iso_date,
    iso_ts,
    number,
    to_int,
    to_long,
)
from coinlake.operators import quality
from coinlake.operators.dedupe import earliest_per_key
from coinlake.schemas import SILVER_COLUMNS, SILVER_KEYS, column_names
from coinlake.session import RunContext, as_utc
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.sources.tables import append_rows, insert_new, single_row
from coinlake.sources.versions import folder_of

log = logging.getLogger(__name__)

LINEAGE = ["source_file_path", "bronze_loaded_at", "element_pos"]
ENVELOPE = ["source_file_path", "bronze_loaded_at", "ingest_ts", "pipeline_run_id"]


def _timed(bronze: DataFrame) -> DataFrame:
    """Envelopes with the instant of their run.  Named before the payload unfolds: beside ``explode`` it
    would be computed again for each element."""
    return bronze.withColumn("ingest_ts", iso_ts("ingestion_timestamp"))


# --------------------------------------------------------------------------- candidates


def markets_candidates(bronze: DataFrame) -> DataFrame:
    """One typed row per element of every markets payload; NULL or empty payloads give none."""
    e = _timed(bronze).select(*ENVELOPE, F.posexplode("payload").alias("element_pos", "c"))
    ts = iso_ts("c.last_updated")
    return e.select(
        "source_file_path",
        "bronze_loaded_at",
        "ingest_ts",
        "element_pos",
        F.col("c.id").alias("coin_id"),
        F.upper("c.symbol").alias("symbol"),
        F.col("c.name").alias("name"),
        F.to_date(ts).alias("snapshot_date"),
        ts.alias("snapshot_timestamp"),
        number("c.current_price").alias("current_price_usd"),
        to_long("c.market_cap").alias("market_cap_usd"),
        to_int("c.market_cap_rank").alias("market_cap_rank"),
        F.coalesce(to_long("c.total_volume"), F.lit(0).cast("bigint")).alias("total_volume_24h_usd"),
        number("c.high_24h").alias("high_24h_usd"),
        number("c.low_24h").alias("low_24h_usd"),
        number("c.price_change_24h").alias("price_change_24h_usd"),
        number("c.price_change_percentage_24h").alias("price_change_pct_24h"),
        number("c.circulating_supply").alias("circulating_supply"),
        number("c.total_supply").alias("total_supply"),
        number("c.ath").alias("ath_usd"),
        iso_date("c.ath_date").alias("ath_date"),
        "pipeline_run_id",
    )


def ohlc_candidates(bronze: DataFrame) -> DataFrame:
    """One typed row per ``[ms, open, high, low, close]`` candle; a short candle leaves the
    missing prices NULL and a bad element nulls only its own field.  ``last_timestamp`` is that
    of the payload's last candle."""
    last = F.array_max(F.transform("payload", lambda c: epoch_ms_to_ts(F.get(c, 0))))
    e = _timed(bronze).withColumn("last_timestamp", last).select(*ENVELOPE, "coin_id", "last_timestamp", F.posexplode("payload").alias("element_pos", "c"))
    ts = epoch_ms_to_ts(F.get("c", 0))
    return e.select(
        "source_file_path",
        "bronze_loaded_at",
        "ingest_ts",
        "element_pos",
        "coin_id",
        ts.alias("ohlc_timestamp"),
        F.to_date(ts).alias("ohlc_date"),
        number(F.get("c", 1)).alias("open_price"),
        number(F.get("c", 2)).alias("high_price"),
        number(F.get("c", 3)).alias("low_price"),
        number(F.get("c", 4)).alias("close_price"),
        "pipeline_run_id",
        "last_timestamp",
    )


def _zip_length(*arrays: Column) -> Column:
    """Length of the shortest list; 0 when any list is NULL."""
    n = None
    for a in arrays:
        size = F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))
        n = size if n is None else F.least(n, size)
    return n


def chart_candidates(bronze: DataFrame) -> DataFrame:
    """Align price, cap and volume lists by position *within each envelope*.

    Element ``i`` of the three lists forms one row for ``i`` below the shortest list's
    length, so values never mix between fetches and no join is needed.
    """
    p, m, v = F.col("payload.prices"), F.col("payload.market_caps"), F.col("payload.total_volumes")
    n = _zip_length(p, m, v)
    e = _timed(bronze).select(
        *ENVELOPE,
        "coin_id",
        p.alias("p"),
        m.alias("m"),
        v.alias("v"),
        F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1))).alias("element_pos"),
    )
    pi, mi, vi = F.get("p", F.col("element_pos")), F.get("m", F.col("element_pos")), F.get("v", F.col("element_pos"))
    return e.select(
        "source_file_path",
        "bronze_loaded_at",
        "ingest_ts",
        "element_pos",
        "coin_id",
        epoch_ms_to_ts(F.get(pi, 0)).alias("hour_timestamp"),
        number(F.get(pi, 1)).alias("price_usd"),
        to_long(F.get(mi, 1)).alias("market_cap_usd"),
        to_long(F.get(vi, 1)).alias("volume_usd"),
        "pipeline_run_id",
    )


def trending_candidates(bronze: DataFrame) -> DataFrame:
    """One typed row per trending item; position is the 0-based score plus one."""
    e = _timed(bronze).select(
        *ENVELOPE,
        iso_date("ingestion_timestamp").alias("trend_run_date"),
        F.posexplode("payload.coins").alias("element_pos", "c"),
    )
    return e.select(
        "source_file_path",
        "bronze_loaded_at",
        "ingest_ts",
        "element_pos",
        "trend_run_date",
        (to_int("c.item.score") + 1).alias("trend_position"),
        F.col("c.item.id").alias("coin_id"),
        F.col("c.item.name").alias("coin_name"),
        F.upper("c.item.symbol").alias("coin_symbol"),
        to_int("c.item.market_cap_rank").alias("market_cap_rank"),
        number("c.item.data.price").alias("coin_price"),
        number("c.item.data.price_change_percentage_24h.usd").alias("price_change_24h_percent"),
        "pipeline_run_id",
    )


def global_candidates(bronze: DataFrame) -> DataFrame:
    """One typed row per global envelope (a NULL payload gives NULL fields)."""
    d = "payload.data."
    ts = epoch_s_to_ts(d + "updated_at")
    return _timed(bronze).select(
        *ENVELOPE,
        F.lit(0).alias("element_pos"),
        F.to_date(ts).alias("stats_date"),
        ts.alias("stats_timestamp"),
        number(d + "total_market_cap.usd").alias("total_market_cap_usd"),
        number(d + "total_volume.usd").alias("total_volume_24h_usd"),
        number(d + "market_cap_percentage.btc").alias("btc_dominance_pct"),
        number(d + "market_cap_percentage.eth").alias("eth_dominance_pct"),
        to_int(d + "active_cryptocurrencies").alias("active_cryptos"),
        number(d + "market_cap_change_percentage_24h_usd").alias("market_cap_change_pct_24h"),
    )


# --------------------------------------------------------------------------- parse outputs

PARSE_COLUMNS = {
    "markets": [
        "source_file_path", "bronze_loaded_at", "element_pos", "coin_id", "symbol", "name",
        "snapshot_date", "snapshot_timestamp", "current_price_usd", "market_cap_usd",
        "market_cap_rank", "total_volume_24h_usd", "high_24h_usd", "low_24h_usd",
        "price_change_24h_usd", "price_change_pct_24h", "circulating_supply", "total_supply",
        "ath_usd", "ath_date", "pipeline_run_id",
    ],
    "ohlc": [
        "source_file_path", "bronze_loaded_at", "element_pos", "coin_id", "ohlc_timestamp",
        "ohlc_date", "open_price", "high_price", "low_price", "close_price", "pipeline_run_id",
    ],
    "chart": [
        "source_file_path", "bronze_loaded_at", "element_pos", "coin_id", "hour_timestamp",
        "price_usd", "market_cap_usd", "volume_usd", "pipeline_run_id",
    ],
    "trending": [
        "source_file_path", "bronze_loaded_at", "element_pos", "trend_run_date",
        "trend_position", "coin_id", "coin_name", "coin_symbol", "market_cap_rank",
        "coin_price", "price_change_24h_percent", "pipeline_run_id",
    ],
    "global": [
        "source_file_path", "bronze_loaded_at", "stats_date", "stats_timestamp",
        "total_market_cap_usd", "total_volume_24h_usd", "btc_dominance_pct",
        "eth_dominance_pct", "active_cryptos", "market_cap_change_pct_24h", "pipeline_run_id",
    ],
}


def parse_markets(bronze: DataFrame) -> DataFrame:
    """Flattened, typed markets rows with lineage, before rules and deduplication."""
    return markets_candidates(bronze).select(*PARSE_COLUMNS["markets"])


def parse_ohlc(bronze: DataFrame) -> DataFrame:
    """Flattened, typed candles with lineage, before rules and deduplication."""
    return ohlc_candidates(bronze).select(*PARSE_COLUMNS["ohlc"])


def parse_market_chart(bronze: DataFrame) -> DataFrame:
    """Position-aligned chart points with lineage, before rules and deduplication."""
    return chart_candidates(bronze).select(*PARSE_COLUMNS["chart"])


def parse_trending(bronze: DataFrame) -> DataFrame:
    """Flattened, typed trending items with lineage, before rules and deduplication."""
    return trending_candidates(bronze).select(*PARSE_COLUMNS["trending"])


def parse_global(bronze: DataFrame) -> DataFrame:
    """Typed global rows with lineage, before rules and deduplication."""
    return global_candidates(bronze).select(*PARSE_COLUMNS["global"])


# --------------------------------------------------------------------------- silver tables


@dataclass(frozen=True)
class SilverSpec:
    """How one bronze table becomes one silver table."""

    table: str
    source: str
    candidates: Callable[[DataFrame], DataFrame]
    rules: Callable[[], quality.Rules]
    required: list[str]
    # Batch rows that yield no candidate (reported in run metrics).
    empty_payload: Callable[[], Column]

    @property
    def keys(self) -> list[str]:
        return SILVER_KEYS[self.table]

    @property
    def time_key(self) -> str:
        """The key column that is a date or time; merges prune the target on its range."""
        return TIME_KEYS[self.table]

    @property
    def columns(self) -> list[str]:
        return column_names(SILVER_COLUMNS[self.table])


TIME_KEYS = {
    "market_snapshot": "snapshot_date",
    "ohlc_history": "ohlc_timestamp",
    "hourly_timeseries": "hour_timestamp",
    "trending_coins": "trend_run_date",
    "global_stats": "stats_date",
}


def _empty_list(c: str) -> Callable[[], Column]:
    return lambda: F.coalesce(F.size(c) == 0, F.lit(True))


def _empty_chart() -> Column:
    sizes = [F.coalesce(F.size(f"payload.{n}"), F.lit(0)) for n in ("prices", "market_caps", "total_volumes")]
    return F.least(*sizes) == 0


SPECS: dict[str, SilverSpec] = {
    "market_snapshot": SilverSpec(
        "market_snapshot", "coins_markets_raw", markets_candidates, quality.market_rules,
        ["pipeline_run_id", "ingestion_timestamp", "payload", "bronze_loaded_at", "source_file_path"],
        _empty_list("payload"),
    ),
    "ohlc_history": SilverSpec(
        "ohlc_history", "ohlc_raw", ohlc_candidates, quality.ohlc_rules,
        ["pipeline_run_id", "ingestion_timestamp", "coin_id", "payload", "bronze_loaded_at", "source_file_path"],
        _empty_list("payload"),
    ),
    "hourly_timeseries": SilverSpec(
        "hourly_timeseries", "market_chart_raw", chart_candidates, quality.hourly_rules,
        ["pipeline_run_id", "ingestion_timestamp", "coin_id", "payload", "bronze_loaded_at", "source_file_path"],
        _empty_chart,
    ),
    "trending_coins": SilverSpec(
        "trending_coins", "trending_raw", trending_candidates, quality.trending_rules,
        ["pipeline_run_id", "ingestion_timestamp", "payload", "bronze_loaded_at", "source_file_path"],
        _empty_list("payload.coins"),
    ),
    "global_stats": SilverSpec(
        "global_stats", "global_raw", global_candidates, quality.global_rules,
        ["pipeline_run_id", "ingestion_timestamp", "payload", "bronze_loaded_at", "source_file_path"],
        lambda: F.col("payload").isNull(),
    ),
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """The contract columns of ``table`` in order.  A missing column or one of another type fails here,
    before anything is written."""
    return quality.require_schema(df, SILVER_COLUMNS[table], table)


def judged_rows(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Candidates with ``passes``: whether they pass the table's rules."""
    return quality.judge(spec.candidates(bronze), spec.rules())


def clean_rows(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Candidates that pass the table's rules, before deduplication."""
    return quality.apply_rules(spec.candidates(bronze), spec.rules())


def silver_rows(spec: SilverSpec, bronze: DataFrame, run: RunContext) -> DataFrame:
    """The silver rows of a bronze batch: cleaned, one per key (earliest load wins), stamped."""
    kept = earliest_per_key(clean_rows(spec, bronze), spec.keys)
    return conform(kept.withColumn("silver_processed_timestamp", F.lit(run.run_ts)), spec.table)


def market_snapshot(bronze: DataFrame, run: RunContext) -> DataFrame:
    return silver_rows(SPECS["market_snapshot"], bronze, run)


def ohlc_history(bronze: DataFrame, run: RunContext) -> DataFrame:
    return silver_rows(SPECS["ohlc_history"], bronze, run)


def hourly_timeseries(bronze: DataFrame, run: RunContext) -> DataFrame:
    return silver_rows(SPECS["hourly_timeseries"], bronze, run)


def trending_coins(bronze: DataFrame, run: RunContext) -> DataFrame:
    return silver_rows(SPECS["trending_coins"], bronze, run)


def global_stats(bronze: DataFrame, run: RunContext) -> DataFrame:
    return silver_rows(SPECS["global_stats"], bronze, run)


# --------------------------------------------------------------------------- incremental load


@dataclass
class LoadResult:
    table_name: str
    bronze_rows: int
    parsed_rows: int
    kept_rows: int
    distinct_keys: int
    inserted_rows: int
    empty_payloads: int
    batch_max_ts: object
    bookmark_moved: bool

    def as_row(self) -> tuple:
        return (
            self.table_name, self.bronze_rows, self.parsed_rows, self.kept_rows,
            self.distinct_keys, self.inserted_rows, self.empty_payloads,
        )


METRICS_DDL = (
    "run_id STRING, logged_at TIMESTAMP, table_name STRING, bronze_rows BIGINT, parsed_rows BIGINT, kept_rows BIGINT, "
    "distinct_keys BIGINT, inserted_rows BIGINT, empty_payloads BIGINT"
)


class StopAfterMerge(RuntimeError):
    """Raised on purpose between the merge and the bookmark move (to exercise replays)."""


@dataclass(frozen=True)
class BatchProfile:
    bronze_rows: int
    empty_payloads: int
    parsed_rows: int
    kept_rows: int
    batch_max: object
    key_low: object
    key_high: object


def batch_profile(spec: SilverSpec, batch: DataFrame, judged: DataFrame) -> BatchProfile:
    """Counts of a batch and its candidates (bronze rows, empty payloads, parsed and kept candidates), its
    greatest load instant and the range of the time key among kept rows, in one Spark job.

    The bronze-level and candidate-level figures are two partial/final aggregates combined
    with a union, so each task sends one row to the driver.
    """
    ok = F.col("passes")
    key_type = judged.schema[spec.time_key].dataType.simpleString()
    key = F.col(spec.time_key)
    head = batch.agg(
        F.count(F.lit(1)).alias("a"), F.count_if(spec.empty_payload()).alias("b"),
        F.max("bronze_loaded_at").alias("ts"),
    ).select(F.lit("bronze").alias("level"), "a", "b", "ts",
             F.lit(None).cast(key_type).alias("lo"), F.lit(None).cast(key_type).alias("hi"))
    gate = judged.agg(
        F.count(F.lit(1)).alias("a"), F.count_if(ok).alias("b"),
        F.min(F.when(ok, key)).alias("lo"), F.max(F.when(ok, key)).alias("hi"),
    ).select(F.lit("candidates").alias("level"), "a", "b", F.lit(None).cast("timestamp").alias("ts"), "lo", "hi")
    rows = {r["level"]: r for r in head.unionByName(gate).collect()}
    b, c = rows["bronze"], rows["candidates"]
    return BatchProfile(int(b["a"]), int(b["b"] or 0), int(c["a"]), int(c["b"] or 0), *map(as_utc, (b["ts"], c["lo"], c["hi"])))


def load_silver(
    spark: SparkSession,
    spec: SilverSpec,
    bronze: DataFrame,
    target_path: str,
    bookmarks: BookmarkStore,
    run: RunContext,
    metrics_path: str | None = None,
    max_drop_fraction: float = 0.40,
    stop_after_merge: bool = False,
    judged: DataFrame | None = None,
) -> LoadResult:
    """One incremental, repeatable load of ``spec.table``.

    1. Check the bronze table has the columns the load needs (no data is read).
    2. Take rows loaded strictly after the source's bookmark.
    3. Flatten and type; fail before writing if the rules drop more than the limit.
    4. Deduplicate per key (earliest load wins) and merge insert-only into the target.
    5. Only then move the bookmark to the batch's greatest load instant, so a crash between
       merge and bookmark replays the same batch, which the merge turns into a no-op.
    6. Append a metrics row; a failure to do so is logged, not raised.

    ``judged`` holds the judged rows of ``bronze``, from a caller that runs many loads and plans them once.
    """
    quality.require_columns(bronze, spec.required, spec.source)
    bookmark = bookmarks.get(spec.source)
    unseen = F.lit(True) if bookmark is None else F.col("bronze_loaded_at") > F.lit(bookmark)
    batch = bronze.filter(unseen)
    judged = judged_rows(spec, batch) if judged is None else judged.filter(unseen)
    profile = batch_profile(spec, batch, judged)
    n_bronze, n_empty, n_parsed, n_kept = profile.bronze_rows, profile.empty_payloads, profile.parsed_rows, profile.kept_rows
    batch_max = profile.batch_max
    if batch_max is None:
        log.info("%s: no new bronze rows", spec.table)
        result = LoadResult(spec.table, 0, 0, 0, 0, 0, 0, None, False)
        _append_metrics(spark, metrics_path, result, run)
        return result

    quality.check_drop_rate(quality.GateResult(spec.table, n_parsed, n_kept), max_drop_fraction)

    obs = Observation(f"{spec.table}_keys")
    kept = earliest_per_key(judged.filter("passes"), spec.keys)
    kept = kept.observe(obs, F.count(F.lit(1)).alias("distinct_keys"))
    rows = conform(kept.withColumn("silver_processed_timestamp", F.lit(run.run_ts)), spec.table)
    inserted = insert_new(spark, rows, folder_of(spark, target_path), spec.keys, (spec.time_key, profile.key_low, profile.key_high))
    distinct_keys = int(obs.get["distinct_keys"]) if profile.key_low is not None else 0

    if stop_after_merge:
        raise StopAfterMerge(f"{spec.table}: stopped after merge, bookmark not moved")
    moved = bookmarks.advance(spec.source, batch_max, run.run_ts)
    result = LoadResult(
        spec.table, n_bronze, n_parsed, n_kept, distinct_keys, inserted, n_empty,
        batch_max, moved,
    )
    _append_metrics(spark, metrics_path, result, run)
    return result


def _append_metrics(
    spark: SparkSession, metrics_path: str | None, result: LoadResult, run: RunContext
) -> None:
    if metrics_path is None:
        return
    try:
        append_rows(single_row(spark, METRICS_DDL, run.run_id, run.run_ts, *result.as_row()), metrics_path)
    except Exception:  # the metrics log must never fail a load
        log.exception("%s: could not append run metrics", result.table_name)
