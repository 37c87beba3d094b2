"""Operational reports over bronze tables, bookmarks and landing files.

Each report is one or two aggregates per table.  Per-table results are combined with
``unionByName`` so that the five bronze tables are profiled in a single Spark job.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.functions.documents import is_object, quote_numbers
from coinlake.functions.parsing import iso_ts
from coinlake.operators import quality
from coinlake.plans import silver
from coinlake.schemas import BRONZE_REQUIRED, BRONZE_TABLES, FEEDS, SILVER_KEYS
from coinlake.sources import bookmarks

log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class BronzeValidationError(ValueError):
    """Raised once after all bronze tables were checked, naming every failing table."""


def validate_bronze(spark: SparkSession, tables: dict[str, DataFrame], raise_on_fail: bool = True) -> DataFrame:
    """One row per table: row count, required columns it lacks (sorted), PASS or FAIL.

    All tables are counted in one job; the job raises only after every table was checked.
    """
    frames = []
    for name, df in tables.items():
        missing = sorted(quality.missing_columns(df, BRONZE_REQUIRED))
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_cols"),
            )
        )
    rows = _union(frames).collect()
    out = [
        (r["table_name"], r["row_count"], list(r["missing_cols"]),
         "PASS" if r["row_count"] > 0 and not r["missing_cols"] else "FAIL")
        for r in rows
    ]
    failed = [r[0] for r in out if r[3] == "FAIL"]
    if failed and raise_on_fail:
        raise BronzeValidationError(f"bronze validation failed for: {', '.join(failed)}")
    return spark.createDataFrame(
        out, "table_name string, row_count bigint, missing_cols array<string>, status string"
    )


def missing_columns_report(spark: SparkSession, df: DataFrame, required: list[str]) -> DataFrame:
    """Required top-level columns that ``df`` lacks (case-sensitive); reads no data.

    Loads call :func:`coinlake.operators.quality.require_columns`, which raises one error
    naming all of them.
    """
    return spark.createDataFrame([(c,) for c in quality.missing_columns(df, required)], "column_name string")


def drop_rate_report(raw: dict[str, DataFrame], max_fraction: float = 0.40) -> DataFrame:
    """Per silver table: candidates before and after its rules, drop fraction, and whether the
    load gate would pass; all five tables in one job."""
    frames = []
    for table, spec in silver.SPECS.items():
        cands = spec.candidates(raw[spec.source])
        frames.append(
            cands.agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.count_if(quality.passes(spec.rules())).alias("rows_after"),
            ).select(F.lit(table).alias("table_name"), "rows_before", "rows_after")
        )
    u = _union(frames)
    frac = F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(
        (F.col("rows_before") - F.col("rows_after")) / F.col("rows_before")
    )
    return u.select(
        "table_name", "rows_before", "rows_after", frac.alias("drop_fraction"),
        (frac <= max_fraction).alias("passed"),
    )


def quality_rejects(markets_raw: DataFrame) -> DataFrame:
    """Every flattened market row the snapshot rules drop, with the first rule it breaks."""
    cands = silver.markets_candidates(markets_raw)
    rule = quality.first_failing_rule(quality.market_rules())
    return cands.select(
        "source_file_path", "bronze_loaded_at", "element_pos", "coin_id", rule.alias("rule")
    ).filter(F.col("rule").isNotNull())


def _empty_payload(table: str) -> Column:
    if table == "trending_raw":
        return F.coalesce(F.size("payload.coins") == 0, F.lit(False))
    if table == "global_raw":
        return F.lit(False)
    if table == "market_chart_raw":
        return F.coalesce(F.size("payload.prices") == 0, F.lit(False))
    return F.coalesce(F.size("payload") == 0, F.lit(False))


def bronze_health(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw defects per bronze table: repeated rows, reloaded files, unreadable files, and
    NULL or empty payloads.

    Two aggregation levels: per (file, load batch), then per file, then per table; each is a
    partial/final aggregate, so no file's rows are gathered in one place.
    """
    frames = []
    for name, df in tables.items():
        per_load = df.groupBy("source_file_path", "bronze_loaded_at").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("pipeline_run_id").isNull() & F.col("payload").isNull()).alias("unreadable"),
            F.count_if(F.col("pipeline_run_id").isNotNull() & F.col("payload").isNull()).alias("null_payload"),
            F.count_if(_empty_payload(name)).alias("empty_payload"),
        )
        per_file = per_load.groupBy("source_file_path").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("loads"),
            F.sum("unreadable").alias("unreadable"), F.sum("null_payload").alias("null_payload"),
            F.sum("empty_payload").alias("empty_payload"),
        )
        frames.append(
            per_file.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_files"),
                (F.coalesce(F.sum("n"), F.lit(0)) - F.coalesce(F.sum("loads"), F.lit(0))).cast("bigint").alias("repeated_rows"),
                F.count_if(F.col("loads") >= 2).alias("reloaded_files"),
                F.coalesce(F.sum("unreadable"), F.lit(0)).cast("bigint").alias("unreadable_rows"),
                F.coalesce(F.sum("null_payload"), F.lit(0)).cast("bigint").alias("null_payload_rows"),
                F.coalesce(F.sum("empty_payload"), F.lit(0)).cast("bigint").alias("empty_payload_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)


def unreadable_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of files that could not be parsed (no envelope, no payload), for quarantine."""
    frames = [
        df.filter(F.col("pipeline_run_id").isNull() & F.col("payload").isNull()).select(
            F.lit(name).alias("table_name"), "source_file_path", "source_file_name", "bronze_loaded_at"
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def pending_loads(spark: SparkSession, tables: dict[str, DataFrame], marks: DataFrame) -> DataFrame:
    """Per bronze table: bookmark, newest load batch, rows and batches still waiting, and the
    lag between the two in hours."""
    cur = {r["source_table"]: r["last_processed_ts"] for r in bookmarks.current(marks).collect()}
    frames = []
    for name, df in tables.items():
        mark = cur.get(name)
        after = F.lit(True) if mark is None else F.col("bronze_loaded_at") > F.lit(mark)
        frames.append(
            df.agg(
                F.max("bronze_loaded_at").alias("latest_load"),
                F.count_if(after).alias("pending_rows"),
                F.count_distinct(F.when(after, F.col("bronze_loaded_at"))).alias("pending_batches"),
            ).select(
                F.lit(name).alias("source_table"),
                F.lit(mark).cast("timestamp").alias("bookmark"),
                "latest_load", "pending_rows", "pending_batches",
            )
        )
    u = _union(frames)
    lag = (F.unix_micros(F.col("latest_load")) - F.unix_micros(F.col("bookmark"))) / 3.6e9
    return u.select("source_table", "bookmark", "latest_load", "pending_rows", "pending_batches", lag.alias("lag_hours"))


FEED_SEGMENT = "/(" + "|".join(FEEDS) + ")/"


def landing_backlog(landing: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed: landing files, JSON files, empty and unparseable ones, files not yet in any
    bronze table, and the oldest waiting file."""
    loaded = _union([df.select(F.col("source_file_path").alias("file_path")) for df in tables.values()]).distinct()
    nonempty_json = F.col("is_json") & ~F.col("is_empty")
    # Bodies are reduced to flags before the join, so that only paths are shuffled.
    f = landing.select(
        "file_path", "landed_at",
        F.regexp_extract("file_path", FEED_SEGMENT, 1).alias("feed"),
        F.col("file_path").endswith(".json").alias("is_json"),
        (F.length("body") == 0).alias("is_empty"),
        (~is_object(quote_numbers(F.col("body")))).alias("broken"),
    ).filter(F.col("feed") != "")
    f = f.join(loaded.withColumn("_loaded", F.lit(True)), "file_path", "left")
    pending = nonempty_json & F.col("_loaded").isNull()
    return f.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("is_json")).alias("json_files"),
        F.count_if(F.col("is_json") & F.col("is_empty")).alias("empty_files"),
        F.count_if(pending).alias("pending_files"),
        F.count_if(nonempty_json & F.col("broken")).alias("unparseable_files"),
        F.min(F.when(pending, F.col("landed_at"))).alias("oldest_pending"),
    )


def late_files(tables: dict[str, DataFrame], late_hours: float = 30.0) -> DataFrame:
    """Per feed and run day: files, files first loaded more than ``late_hours`` after their
    run, files loaded more than once, and the worst delay in hours."""
    rows = _union([
        df.select("source_file_path", "source_endpoint", "ingestion_timestamp", "bronze_loaded_at")
        for df in tables.values()
    ]).filter(F.col("ingestion_timestamp").isNotNull() & F.col("source_endpoint").isNotNull())
    per_file = rows.groupBy("source_file_path").agg(
        F.first("source_endpoint").alias("source_endpoint"),
        F.min(iso_ts("ingestion_timestamp")).alias("run_ts"),
        F.min("bronze_loaded_at").alias("first_load"),
        F.count_distinct("bronze_loaded_at").alias("loads"),
    )
    delay = (F.unix_micros(F.col("first_load")) - F.unix_micros(F.col("run_ts"))) / 3.6e9
    return per_file.withColumn("delay", delay).groupBy(
        "source_endpoint", F.to_date("run_ts").alias("run_date")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("delay") > late_hours).alias("late_files"),
        F.count_if(F.col("loads") >= 2).alias("reloaded_files"),
        F.max("delay").cast("double").alias("max_delay_hours"),
    )


def run_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per poller run: coins listed versus candle and chart files received (with the ids
    missing, sorted), and whether trending and global files arrived."""
    markets = tables["coins_markets_raw"].filter(F.col("payload").isNotNull())
    runs = markets.groupBy("pipeline_run_id").agg(F.min("ingestion_timestamp").alias("run_ts"))
    listed = markets.select("pipeline_run_id", F.explode("payload.id").alias("coin_id")).filter(
        F.col("coin_id").isNotNull()
    ).distinct()

    def received(name: str) -> DataFrame:
        return tables[name].filter(F.col("payload").isNotNull() & F.col("pipeline_run_id").isNotNull()).select(
            "pipeline_run_id", "coin_id").distinct()

    ohlc, chart = received("ohlc_raw"), received("market_chart_raw")

    def missing(got: DataFrame, name: str) -> DataFrame:
        return listed.join(got, ["pipeline_run_id", "coin_id"], "left_anti").groupBy("pipeline_run_id").agg(
            F.array_sort(F.collect_list("coin_id")).alias(name))

    def count(got: DataFrame, name: str) -> DataFrame:
        return got.filter(F.col("coin_id").isNotNull()).groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias(name))

    def present(name: str, flag: str) -> DataFrame:
        return tables[name].select("pipeline_run_id").filter(F.col("pipeline_run_id").isNotNull()).distinct().withColumn(flag, F.lit(True))

    n_listed = listed.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("n_listed"))
    out = (
        runs.join(n_listed, "pipeline_run_id", "left")
        .join(count(ohlc, "n_ohlc"), "pipeline_run_id", "left")
        .join(count(chart, "n_chart"), "pipeline_run_id", "left")
        .join(missing(ohlc, "missing_ohlc"), "pipeline_run_id", "left")
        .join(missing(chart, "missing_chart"), "pipeline_run_id", "left")
        .join(present("trending_raw", "has_trending"), "pipeline_run_id", "left")
        .join(present("global_raw", "has_global"), "pipeline_run_id", "left")
    )
    empty = F.array().cast("array<string>")
    return out.select(
        "pipeline_run_id", "run_ts",
        F.coalesce("n_listed", F.lit(0)).cast("bigint").alias("n_listed"),
        F.coalesce("n_ohlc", F.lit(0)).cast("bigint").alias("n_ohlc"),
        F.coalesce("n_chart", F.lit(0)).cast("bigint").alias("n_chart"),
        F.coalesce("missing_ohlc", empty).alias("missing_ohlc"),
        F.coalesce("missing_chart", empty).alias("missing_chart"),
        F.coalesce("has_trending", F.lit(False)).alias("has_trending"),
        F.coalesce("has_global", F.lit(False)).alias("has_global"),
    )


# --------------------------------------------------------------------------- market summaries


def symbol_collisions(snapshots: DataFrame) -> DataFrame:
    """Trimmed ticker symbols carried by two or more distinct coins, with those coins."""
    s = snapshots.select(F.regexp_replace("symbol", r"^\s+|\s+$", "").alias("symbol"), "coin_id").filter(
        F.col("symbol").isNotNull() & F.col("coin_id").isNotNull()
    ).distinct()
    return s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_coins"), F.array_sort(F.collect_list("coin_id")).alias("coin_ids")
    ).filter(F.col("n_coins") >= 2)


def coin_directory(snapshots: DataFrame) -> DataFrame:
    """Coin dimension: latest name and symbol, first and last day seen, days listed, best
    rank and latest market cap."""
    latest = F.max_by(F.struct("name", "symbol", "market_cap_usd"), "snapshot_date")
    return snapshots.groupBy("coin_id").agg(
        latest.alias("l"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_listed"),
        F.min("market_cap_rank").alias("best_rank"),
    ).select(
        "coin_id", F.col("l.name").alias("name"), F.col("l.symbol").alias("symbol"),
        "first_seen", "last_seen", "days_listed", "best_rank",
        F.col("l.market_cap_usd").alias("latest_market_cap_usd"),
    )


def market_breadth(snapshots: DataFrame) -> DataFrame:
    """Per day: coins advancing, declining and flat, advance/decline ratio, total cap."""
    chg = F.col("price_change_pct_24h")
    b = snapshots.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_coins"),
        F.count_if(chg > 0).alias("n_gainers"),
        F.count_if(chg < 0).alias("n_losers"),
        F.count_if(chg.isNull() | (chg == 0)).alias("n_flat"),
        F.sum("market_cap_usd").cast("bigint").alias("total_market_cap_usd"),
    )
    ratio = F.when(F.col("n_losers") > 0, F.col("n_gainers").cast("double") / F.col("n_losers"))
    return b.select(
        "snapshot_date", "n_coins", "n_gainers", "n_losers", "n_flat",
        ratio.alias("advance_decline_ratio"), "total_market_cap_usd",
    )


def trending_frequency(trending: DataFrame) -> DataFrame:
    """Per coin: days trending, first and last day, best and average position, days at #1."""
    return trending.groupBy("coin_id").agg(
        F.count_distinct("trend_run_date").alias("days_trending"),
        F.min("trend_run_date").alias("first_date"),
        F.max("trend_run_date").alias("last_date"),
        F.min("trend_position").alias("best_position"),
        F.avg("trend_position").alias("avg_position"),
        F.count_distinct(F.when(F.col("trend_position") == 1, F.col("trend_run_date"))).alias("days_top1"),
    )


def trending_new_entrants(trending: DataFrame) -> DataFrame:
    """Coins trending on a day without having trended on the previous day with data.

    The calendar of trending days has one row per day (bounded by the covered time span), so
    ordering it needs no partitioning.
    """
    days = trending.select("trend_run_date").distinct()
    prev = days.withColumn("prev_date", F.lag("trend_run_date").over(Window.orderBy("trend_run_date")))
    rows = trending.select("trend_run_date", "coin_id", "trend_position").join(
        prev.filter(F.col("prev_date").isNotNull()), "trend_run_date"
    )
    seen = trending.select(F.col("trend_run_date").alias("prev_date"), "coin_id")
    return rows.join(seen, ["prev_date", "coin_id"], "left_anti").select(
        "trend_run_date", "coin_id", "trend_position", "prev_date"
    )
