"""Runnable jobs: each takes a session and the folder holding the bronze tables.

Every job reads the raw tables under ``root`` (``<root>/<table>.parquet``), derives what it
needs with Spark, and returns a DataFrame.  Jobs that write tables write them to a fresh
folder under the cluster's shared root (``spark.checkpoint.dir``) and return the written
table read back, which also cuts the lineage of the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import iso_ts
from coinlake.operators.series import top_n_per_group
from coinlake.plans import analytics, gold, profiles, reports, silver, studies
from coinlake.schemas import BRONZE_TABLES, GOLD_KEYS, SILVER_COLUMNS
from coinlake.session import RunContext, as_utc, new_work_dir, prepare
from coinlake.sources import bookmarks as bookmarks_io
from coinlake.sources import bronze as bronze_io
from coinlake.sources import versions
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.sources.bronze import read_table
from coinlake.sources.clustering import read_share
from coinlake.sources.tables import merge_new, path_exists, replace_table


class Lake:
    """The tables of one lake folder, with silver and gold derived on demand (no writes)."""

    def __init__(self, spark: SparkSession, root: str, run: RunContext | None = None):
        self.spark = prepare(spark)
        self.root = root
        self.run = run or RunContext()

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def bookmarks(self) -> DataFrame | None:
        """Stored load bookmarks, or None before the first load."""
        known = path_exists(self.spark, f"{self.root}/bronze_watermarks.parquet")
        return self.raw("bronze_watermarks") if known else None

    def silver(self, table: str) -> DataFrame:
        spec = silver.SPECS[table]
        return silver.silver_rows(spec, self.raw(spec.source), self.run)

    def stored_silver(self, table: str) -> DataFrame:
        """A silver table written once, for plans that read it several times."""
        path = new_work_dir(self.spark, table)
        replace_table(self.silver(table), path)
        return self.spark.read.parquet(path)

    def daily_market_summary(self) -> DataFrame:
        return gold.daily_market_summary(self.silver("market_snapshot"), self.run)

    def ohlc_enriched(self) -> DataFrame:
        return gold.ohlc_enriched(self.silver("ohlc_history"), self.run)

    def trending_enriched(self) -> DataFrame:
        return gold.trending_enriched(self.silver("trending_coins"), self.silver("market_snapshot"), self.run)

    def global_daily(self) -> DataFrame:
        return gold.global_daily(self.silver("global_stats"), self.run)

    def kpi_price_trends(self, hourly: DataFrame | None = None) -> DataFrame:
        """Price trends of the stored table ``hourly``, which is built first unless given."""
        return gold.kpi_price_trends(
            hourly or self.stored_silver("hourly_timeseries"), self.silver("market_snapshot"), self.global_daily()
        )


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# --------------------------------------------------------------------------- parse


def parse_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every markets envelope flattened to one typed row per listed coin."""
    return silver.parse_markets(Lake(spark, root).raw("coins_markets_raw"))


def parse_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Every candle envelope flattened to one typed row per candle."""
    return silver.parse_ohlc(Lake(spark, root).raw("ohlc_raw"))


def parse_market_chart(spark: SparkSession, root: str) -> DataFrame:
    """Every chart envelope flattened to one row per position-aligned time point."""
    return silver.parse_market_chart(Lake(spark, root).raw("market_chart_raw"))


def parse_trending(spark: SparkSession, root: str) -> DataFrame:
    """Every trending envelope flattened to one typed row per trending coin."""
    return silver.parse_trending(Lake(spark, root).raw("trending_raw"))


def parse_global(spark: SparkSession, root: str) -> DataFrame:
    """One typed global-market row per global envelope."""
    return silver.parse_global(Lake(spark, root).raw("global_raw"))


# --------------------------------------------------------------------------- silver loads


def run_silver_load(spark: SparkSession, root: str, table: str, work: str | None = None, run: RunContext | None = None):
    """Incrementally load ``table`` from its bronze table under ``root`` into ``work``.

    The bookmarks stored with the raw tables are copied into ``work`` first, so the run can
    advance them without touching its input.  Returns ``(work, LoadResult)``.
    """
    lake = Lake(spark, root, run)
    work = work or new_work_dir(spark, f"load_{table}")
    store = BookmarkStore(spark, f"{work}/bookmarks")
    if not store.exists() and lake.bookmarks() is not None:
        store.seed(lake.bookmarks())
    spec = silver.SPECS[table]
    result = silver.load_silver(
        spark, spec, lake.raw(spec.source), f"{work}/{table}", store, lake.run,
        metrics_path=f"{work}/silver_run_log",
    )
    return work, result


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else _empty(spark, ddl)


def _load_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    work, _ = run_silver_load(spark, root, table)
    return _read_or_empty(spark, f"{work}/{table}", SILVER_COLUMNS[table])


def load_market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of market_snapshot; returns the rows inserted into a new table."""
    return _load_job(spark, root, "market_snapshot")


def load_ohlc_history(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of ohlc_history; returns the rows inserted into a new table."""
    return _load_job(spark, root, "ohlc_history")


def load_hourly_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of hourly_timeseries; returns the rows inserted into a new table."""
    return _load_job(spark, root, "hourly_timeseries")


def load_trending_coins(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of trending_coins; returns the rows inserted into a new table."""
    return _load_job(spark, root, "trending_coins")


def load_global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of global_stats; returns the rows inserted into a new table."""
    return _load_job(spark, root, "global_stats")


# --------------------------------------------------------------------------- gold history


def _merge_job(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path = f"{new_work_dir(spark, table)}/{table}"
    merge_new(spark, df, path, GOLD_KEYS[table])
    return spark.read.parquet(path)


def build_daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily market summary per coin and day, merged insert-only into its history table."""
    return _merge_job(spark, Lake(spark, root).daily_market_summary(), "daily_market_summary")


def build_ohlc_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched candles, merged insert-only into their history table."""
    return _merge_job(spark, Lake(spark, root).ohlc_enriched(), "ohlc_enriched")


def build_trending_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Trending coins flagged for presence in that day's market list, merged insert-only."""
    return _merge_job(spark, Lake(spark, root).trending_enriched(), "trending_enriched")


def build_global_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily global market figures with dominance split and sentiment, merged insert-only."""
    return _merge_job(spark, Lake(spark, root).global_daily(), "global_daily")


# --------------------------------------------------------------------------- KPI slices


def _replace_job(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path = f"{new_work_dir(spark, table)}/{table}"
    replace_table(df, path)
    return spark.read.parquet(path)


def kpi_market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Latest market day per coin with the latest global context (KPI table replaced)."""
    lake = Lake(spark, root)
    return _replace_job(spark, gold.kpi_market_overview(lake.daily_market_summary(), lake.global_daily()), "kpi_market_overview")


def kpi_gainers_losers(spark: SparkSession, root: str) -> DataFrame:
    """Every coin of the last 30 days with rank, category and badge (KPI table replaced)."""
    lake = Lake(spark, root)
    return _replace_job(spark, gold.kpi_gainers_losers(lake.daily_market_summary()), "kpi_gainers_losers")


def kpi_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per-candle 30-candle volatility over the last 90 days (KPI table replaced)."""
    lake = Lake(spark, root)
    return _replace_job(spark, gold.kpi_volatility(lake.ohlc_enriched(), lake.silver("market_snapshot")), "kpi_volatility")


def kpi_trending_widget(spark: SparkSession, root: str) -> DataFrame:
    """Trending coins of the latest trending day (KPI table replaced)."""
    lake = Lake(spark, root)
    return _replace_job(spark, gold.kpi_trending_widget(lake.trending_enriched()), "kpi_trending_widget")


def kpi_price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Hourly history with volume spikes, names and global context (KPI table replaced)."""
    lake = Lake(spark, root)
    return _replace_job(spark, lake.kpi_price_trends(), "kpi_price_trends")


def top_universe(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The ``n`` largest coins by market cap on each snapshot day."""
    snap = Lake(spark, root).silver("market_snapshot")
    ranked = top_n_per_group(snap, "snapshot_date", "market_cap_usd", "coin_id", n, "universe_rank")
    return ranked.select("snapshot_date", "coin_id", "market_cap_usd", "universe_rank")


# --------------------------------------------------------------------------- bronze and bookmarks


def _bronze(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.raw(name) for name in BRONZE_TABLES}


def validate_bronze(spark: SparkSession, root: str) -> DataFrame:
    """PASS/FAIL per bronze table (rows present, envelope and audit columns present); fails
    once, naming every failing table, after all five were checked."""
    return reports.validate_bronze(spark, _bronze(Lake(spark, root)))


CHECKED_COLUMNS = ["pipeline_run_id", "payload", "bronze_loaded_at", "coin_id", "Payload", "ingestion_timestamp"]


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns absent from the markets bronze table (case-sensitive, no data read).

    Loads use :func:`coinlake.operators.quality.require_columns`, which raises one error
    naming every missing column; this report lists them.
    """
    return reports.missing_columns_report(spark, Lake(spark, root).raw("coins_markets_raw"), CHECKED_COLUMNS)


def drop_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    """Share of flattened rows each silver table's rules drop, and whether its gate passes."""
    return reports.drop_rate_report(_bronze(Lake(spark, root)))


def quality_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every flattened market row the snapshot rules drop, with the first rule it breaks."""
    return reports.quality_rejects(Lake(spark, root).raw("coins_markets_raw"))


def read_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the most recent load batch of the candle bronze table."""
    return bronze_io.read_latest_batch(Lake(spark, root).raw("ohlc_raw"))


def read_incremental_batch(spark: SparkSession, root: str) -> DataFrame:
    """Candle envelopes loaded after the stored bookmark; the batch's greatest load instant
    (the next bookmark) is recorded in the DataFrame's metadata as ``batch_max_ts``."""
    lake = Lake(spark, root)
    marks = lake.bookmarks()
    row = None if marks is None else bookmarks_io.current(marks).filter(F.col("source_table") == "ohlc_raw").first()
    bookmark = None if row is None else as_utc(row["last_processed_ts"])
    batch, batch_max = bronze_io.read_incremental(lake.raw("ohlc_raw"), bookmark)
    return batch.withMetadata("bronze_loaded_at", {"batch_max_ts": None if batch_max is None else batch_max.isoformat()})


def current_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """Current load bookmark of each bronze table, NULL where none was stored."""
    return bookmarks_io.report(Lake(spark, root).bookmarks(), BRONZE_TABLES, spark)


def load_all_silver(spark: SparkSession, root: str, work: str | None = None, run: RunContext | None = None):
    """Load the five silver tables incrementally into ``work``, sharing one bookmark store.

    Returns ``(work, {table: LoadResult})``.
    """
    run = run or RunContext()
    work = work or new_work_dir(spark, "silver")
    results = {}
    for table in silver.SPECS:
        work, results[table] = run_silver_load(spark, root, table, work, run)
    return work, results


def advance_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """Run the five incremental silver loads; each bookmark moves after its merge succeeds.
    Returns the bookmark state afterwards, one current row per source."""
    work, _ = load_all_silver(spark, root)
    return BookmarkStore(spark, f"{work}/bookmarks").current()


def silver_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run the five incremental silver loads and return the metrics rows they appended."""
    work, _ = load_all_silver(spark, root)
    return spark.read.parquet(f"{work}/silver_run_log").select(
        "table_name", "bronze_rows", "parsed_rows", "kept_rows", "distinct_keys", "inserted_rows", "empty_payloads"
    )


def merge_insert_new(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only merge of candles loaded after the bookmark into the candle history built
    from the rows up to it; one row of counts before, inserted and after."""
    lake = Lake(spark, root)
    raw = lake.raw("ohlc_raw")
    row = bookmarks_io.current(lake.raw("bronze_watermarks")).filter(F.col("source_table") == "ohlc_raw").first()
    mark = None if row is None else row["last_processed_ts"]
    path = f"{new_work_dir(spark, 'merge_insert_new')}/ohlc_history"
    spec = silver.SPECS["ohlc_history"]
    if mark is not None:
        merge_new(spark, silver.silver_rows(spec, raw.filter(F.col("bronze_loaded_at") <= F.lit(mark)), lake.run), path, spec.keys)
        after = raw.filter(F.col("bronze_loaded_at") > F.lit(mark))
    else:
        after = raw
    stats = merge_new(spark, silver.silver_rows(spec, after, lake.run), path, spec.keys)
    return spark.createDataFrame(
        [(stats.rows_before, stats.rows_inserted, stats.rows_after)],
        "rows_before bigint, rows_inserted bigint, rows_after bigint",
    )


def bronze_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw defects per bronze table; unreadable rows are written to a quarantine table."""
    tables = _bronze(Lake(spark, root))
    work = new_work_dir(spark, "bronze_health")
    reports.unreadable_rows(tables).write.parquet(f"{work}/quarantine")
    return reports.bronze_health(tables)


def pending_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze table: bookmark, newest batch, rows and batches waiting, lag in hours."""
    lake = Lake(spark, root)
    return reports.pending_loads(spark, _bronze(lake), lake.raw("bronze_watermarks"))


def landing_backlog_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: landing files, broken and stray files, files waiting, oldest waiting."""
    lake = Lake(spark, root)
    return reports.landing_backlog(lake.raw("landing_files"), _bronze(lake))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and run day: late and reloaded files and the worst delay."""
    return reports.late_files(_bronze(Lake(spark, root)))


def run_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per poller run: listed coins versus candle and chart files received."""
    return reports.run_coverage(_bronze(Lake(spark, root)))


def symbol_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ticker symbols shared by several coins."""
    return reports.symbol_collisions(Lake(spark, root).silver("market_snapshot"))


def coin_directory(spark: SparkSession, root: str) -> DataFrame:
    """Coin dimension built from the snapshots."""
    return reports.coin_directory(Lake(spark, root).silver("market_snapshot"))


def market_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Advancing, declining and flat coins per day, with total tracked cap."""
    return reports.market_breadth(Lake(spark, root).silver("market_snapshot"))


def trending_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often and how high each coin trends."""
    return reports.trending_frequency(Lake(spark, root).silver("trending_coins"))


def trending_new_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Coins trending on a day but not on the previous trending day."""
    return reports.trending_new_entrants(Lake(spark, root).silver("trending_coins"))


# --------------------------------------------------------------------------- analytics


def daily_candles_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close per coin resampled from the hourly series."""
    return analytics.daily_candles(Lake(spark, root).silver("hourly_timeseries"))


def hourly_aligned_series(spark: SparkSession, root: str) -> DataFrame:
    """One point per coin and clock hour."""
    return analytics.hourly_aligned(Lake(spark, root).silver("hourly_timeseries"))


def hourly_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Expected, present and missing clock hours per coin."""
    return analytics.hourly_gaps(Lake(spark, root).silver("hourly_timeseries"))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of candle closes per coin."""
    return analytics.max_drawdown(Lake(spark, root).silver("ohlc_history"))


def bullish_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of bullish candles per coin."""
    return analytics.bullish_streaks(Lake(spark, root).silver("ohlc_history"))


def ewma_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Hourly exponentially weighted volatility of log returns per coin."""
    return analytics.ewma_volatility(Lake(spark, root).silver("hourly_timeseries"))


def price_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Hourly prices more than four deviations from the previous 24 points."""
    return analytics.price_outliers(Lake(spark, root).stored_silver("hourly_timeseries"))


def price_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot prices against the hourly price in force just before them."""
    lake = Lake(spark, root)
    return analytics.price_cross_check(lake.silver("market_snapshot"), lake.silver("hourly_timeseries"))


def candle_hourly_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Hourly points inside each candle's window and how many fall outside its range."""
    lake = Lake(spark, root)
    return analytics.candle_hourly_consistency(lake.silver("ohlc_history"), lake.silver("hourly_timeseries"))


def fetch_revision_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly points different fetches report with different prices."""
    return analytics.fetch_revision_conflicts(silver.chart_candidates(Lake(spark, root).raw("market_chart_raw")))


def movers_with_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Top-five movers of each day with that day's hourly volume spikes."""
    lake = Lake(spark, root)
    return analytics.movers_with_volume_spikes(lake.daily_market_summary(), lake.kpi_price_trends())


def approx_distinct_coins_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: chart points and an estimate of distinct coins."""
    return analytics.approx_distinct_coins_daily(silver.parse_market_chart(Lake(spark, root).raw("market_chart_raw")))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile hourly price per coin."""
    return analytics.approx_price_quantiles(Lake(spark, root).silver("hourly_timeseries"))


def approx_trending_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Coins making up at least one percent of trending entries."""
    return analytics.trending_heavy_hitters(silver.parse_trending(Lake(spark, root).raw("trending_raw")))


# --------------------------------------------------------------------------- streaming tables


def _stream_silver_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    from coinlake.streaming import tables as stream_tables

    lake = Lake(spark, root)
    spec = silver.SPECS[table]
    source = bronze_io.table_path(root, spec.source)
    schema = lake.raw(spec.source).schema
    work = new_work_dir(spark, f"stream_{table}")
    target = f"{work}/{table}"
    query = stream_tables.start_silver_stream(
        spark, table, stream_tables.bronze_stream(spark, source, schema), target, f"{work}/_checkpoint"
    )
    query.awaitTermination()
    return stream_tables.read_current(spark, table, target)


def stream_market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """market_snapshot kept current by streaming the markets bronze table."""
    return _stream_silver_job(spark, root, "market_snapshot")


def stream_hourly_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """hourly_timeseries kept current by streaming the chart bronze table."""
    return _stream_silver_job(spark, root, "hourly_timeseries")


def stream_global_daily(spark: SparkSession, root: str) -> DataFrame:
    """global_stats and global_daily kept current by streaming the global bronze table;
    returns global_daily."""
    from coinlake.streaming import tables as stream_tables

    lake = Lake(spark, root)
    source = bronze_io.table_path(root, "global_raw")
    work = new_work_dir(spark, "stream_global_daily")
    query = stream_tables.start_global_daily_stream(
        spark, stream_tables.bronze_stream(spark, source, lake.raw("global_raw").schema),
        f"{work}/global_stats", f"{work}/global_daily", f"{work}/_checkpoint",
    )
    query.awaitTermination()
    return stream_tables.read_current(spark, "global_daily", f"{work}/global_daily")


# --------------------------------------------------------------------------- end-to-end runs


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Load the five silver tables, merge the four gold tables, replace the five KPI tables;
    returns one summary row per gold and KPI table."""
    from coinlake.plans import pipeline

    run = RunContext()
    work, _ = load_all_silver(spark, root, run=run)
    return spark.createDataFrame(pipeline.refresh_gold(spark, work, run), pipeline.SUMMARY_DDL)


def _merge_silver(lake: Lake, work: str, tables: list[str], batch: Column) -> None:
    """Merge the silver rows of the bronze rows in ``batch`` into the tables under ``work``."""
    for table in tables:
        spec = silver.SPECS[table]
        merge_new(lake.spark, silver.silver_rows(spec, lake.raw(spec.source).filter(batch), lake.run), f"{work}/{table}", spec.keys)


def gold_run_log(spark: SparkSession, root: str, first_load_before: str = "2025-04-01") -> DataFrame:
    """The run log of two gold refreshes, the first over the bronze rows of an earlier day."""
    from coinlake.plans import pipeline

    work, runs = new_work_dir(spark, "gold_run_log"), []
    for batch in (F.col("bronze_loaded_at") < F.lit(first_load_before).cast("timestamp"), F.lit(True)):
        lake = Lake(spark, root)
        _merge_silver(lake, work, list(silver.SPECS), batch)
        pipeline.refresh_gold(spark, work, lake.run)
        runs.append((lake.run.run_id, len(runs) + 1))
    log = spark.read.parquet(f"{work}/gold_run_log").join(spark.createDataFrame(runs, "run_id string, run_no int"), "run_id")
    return log.select("run_no", "table_name", "rows_transformed", "rows_before", "rows_inserted", "rows_after")


def cluster_silver_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three large silver tables compacted and clustered on coin and time, with the share of files
    that a filter on either reads."""
    work, report = new_work_dir(spark, "cluster_silver_tables"), []
    _merge_silver(Lake(spark, root), work, list(CLUSTER_KEYS), F.lit(True))
    for table, keys in CLUSTER_KEYS.items():
        path = f"{work}/{table}"
        least = 16 if versions.read_current(spark, path).count() >= 10_000 else 1
        rows = versions.compact(spark, path, keys, least, always=True)
        for key in keys:
            report.append((table, key, rows, *read_share(versions.read_current(spark, path), key)))
    return spark.createDataFrame(report, "table_name string, key_column string, row_count bigint, file_count bigint, read_share double")


CLUSTER_KEYS = {
    "market_snapshot": ["coin_id", "snapshot_date"], "ohlc_history": ["coin_id", "ohlc_date"], "hourly_timeseries": ["coin_id", "hour_timestamp"],
}
GOLD_MEASURES = {
    "daily_market_summary": ("coin_id", "summary_date", "mkt_cap_share_pct"),
    "ohlc_enriched": ("coin_id", "ohlc_timestamp", "rolling_30day_avg_close"),
    "trending_enriched": ("coin_id", "trend_run_date", "is_also_top50"),
    "global_daily": (None, "stats_date", "altcoin_dominance_pct"),
}


def refresh_changed_gold(spark: SparkSession, root: str, first_load_before: str = "2025-05-01") -> DataFrame:
    """Gold tables built from the bronze rows of an earlier day, then brought up to date with all of
    them; returns each row that the second refresh wrote, with its main measure."""
    from coinlake.plans import refresh

    work = new_work_dir(spark, "refresh_changed_gold")
    for batch in (F.col("bronze_loaded_at") < F.lit(first_load_before).cast("timestamp"), F.lit(True)):
        lake = Lake(spark, root)
        _merge_silver(lake, work, list(refresh.SOURCES.values()), batch)
        written = refresh.refresh_changed(spark, work, lake.run)
    parts = [_empty(spark, "table_name string, coin_id string, row_time timestamp, change string, measure double")]
    for name, rows in written.items():
        coin, time, measure = GOLD_MEASURES[name]
        parts.append(rows.select(
            F.lit(name), F.col(coin) if coin else F.lit(None).cast("string"), F.col(time).cast("timestamp"), "change", F.col(measure).cast("double")
        ))
    return reduce(DataFrame.union, parts)


def backfill_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that bronze lacks, appended to the five bronze tables or put in quarantine."""
    from coinlake.plans import backfill

    lake = Lake(spark, root)
    bronze = {name: lake.raw(name) for name in BRONZE_TABLES}
    return backfill.backfill_bronze(lake.raw("landing_files"), bronze, new_work_dir(spark, "backfill_bronze"), lake.run.run_ts)


def resume_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """An hourly load stopped between merge and bookmark move, then replayed: the table ends
    as one clean run leaves it and a third run inserts nothing."""
    spec = silver.SPECS["hourly_timeseries"]
    lake = Lake(spark, root)
    work = new_work_dir(spark, "resume_hourly_load")
    store = BookmarkStore(spark, f"{work}/bookmarks")
    store.seed(lake.raw("bronze_watermarks"))
    target = f"{work}/hourly_timeseries"
    try:
        silver.load_silver(spark, spec, lake.raw(spec.source), target, store, lake.run, stop_after_merge=True)
    except silver.StopAfterMerge:
        pass
    silver.load_silver(spark, spec, lake.raw(spec.source), target, store, RunContext())
    third = silver.load_silver(spark, spec, lake.raw(spec.source), target, store, RunContext())
    if third.inserted_rows:
        raise RuntimeError("a rerun after the replay inserted rows")
    return _read_or_empty(spark, target, SILVER_COLUMNS["hourly_timeseries"])


def market_snapshot_by_batches(spark: SparkSession, root: str) -> DataFrame:
    """market_snapshot loaded one bronze load batch at a time through the bookmark.

    Each run sees the bronze rows up to the next load instant, so its incremental batch is
    exactly one load batch.  The list of load instants (one per daily batch) is small.
    """
    spec = silver.SPECS["market_snapshot"]
    raw = bronze_io.stored_by_batch(Lake(spark, root).raw(spec.source))
    judged = silver.judged_rows(spec, raw)
    work = new_work_dir(spark, "market_snapshot_by_batches")
    store = BookmarkStore(spark, f"{work}/bookmarks")
    target = f"{work}/market_snapshot"
    instants = [as_utc(r[0]) for r in raw.select("bronze_loaded_at").distinct().orderBy("bronze_loaded_at").collect()]
    for instant in instants:
        visible = F.col("bronze_loaded_at") <= F.lit(instant)
        silver.load_silver(spark, spec, raw.filter(visible), target, store, RunContext(), judged=judged.filter(visible))
    return _read_or_empty(spark, target, SILVER_COLUMNS["market_snapshot"])


def coin_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns for every coin pair with at least 20 common days."""
    candles = analytics.daily_candles(Lake(spark, root).silver("hourly_timeseries"))
    return analytics.return_correlation(candles)


def correlation_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of strongly co-moving coins (components of the high-correlation graph)."""
    return analytics.correlation_clusters(coin_return_correlation(spark, root))


def coin_regime_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Market regimes of the coins: k-means on return and risk profiles."""
    lake = Lake(spark, root)
    candles = analytics.daily_candles(lake.silver("hourly_timeseries"))
    return analytics.coin_regimes(candles, lake.silver("ohlc_history"))


def next_day_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Next-day direction classifier trained on earlier days and applied to every day."""
    lake = Lake(spark, root)
    hourly = lake.stored_silver("hourly_timeseries")
    model = f"{new_work_dir(spark, 'next_day_direction_model')}/model"
    return analytics.next_day_direction(
        analytics.daily_candles(hourly), lake.silver("ohlc_history"), lake.kpi_price_trends(hourly), lake.silver("trending_coins"), model
    )


def volume_spike_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a volume spike at each coin's next hourly point."""
    lake = Lake(spark, root)
    model = f"{new_work_dir(spark, 'volume_spike_forecast')}/model"
    return analytics.volume_spike_forecast(lake.kpi_price_trends(), lake.global_daily(), model)


def write_landing_layout(spark: SparkSession, root: str) -> DataFrame:
    """Candle envelopes written back as landing JSON files laid out by feed, coin and date;
    returns one row per written file."""
    from coinlake.sources import landing

    work = new_work_dir(spark, "write_landing_layout")
    envelopes = landing.one_per_file(Lake(spark, root).raw("ohlc_raw").filter(F.col("coin_id").isNotNull()))
    landing.write_landing(envelopes, f"{work}/landing").write.parquet(f"{work}/written")
    return spark.read.parquet(f"{work}/written")


def compact_bronze_table(spark: SparkSession, root: str) -> DataFrame:
    """The chart bronze table rewritten to a new path, clustered by coin and load time."""
    from coinlake.sources import landing

    out = f"{new_work_dir(spark, 'compact_bronze_table')}/market_chart_raw"
    landing.cluster_table(spark, bronze_io.table_path(root, "market_chart_raw"), out, ["coin_id", "bronze_loaded_at"])
    return spark.read.parquet(out)


def stream_volume_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Volume-spike alerts maintained while the chart bronze table is streamed; returns the
    current alerts once the whole table was read."""
    from coinlake.streaming import alerts
    from coinlake.streaming import tables as stream_tables

    lake = Lake(spark, root)
    work = new_work_dir(spark, "stream_volume_spike_alerts")
    source = bronze_io.table_path(root, "market_chart_raw")
    bronze = stream_tables.bronze_stream(spark, source, lake.raw("market_chart_raw").schema)
    query = alerts.start_spike_alerts(spark, bronze, f"{work}/hourly_timeseries", f"{work}/alert_log", f"{work}/_checkpoint")
    query.awaitTermination()
    return alerts.read_alerts(spark, f"{work}/alert_log")


def stablecoin_peg_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in which a dollar-pegged coin trades more than 0.5% away from $1."""
    return analytics.peg_deviation_episodes(Lake(spark, root).silver("hourly_timeseries"))


# --------------------------------------------------------------------------- market studies


def dominance_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """How BTC, ETH and altcoin dominance change in a day and a week, days ranked by altcoin move."""
    return studies.dominance_trend(Lake(spark, root).global_daily())


def listing_churn_daily(spark: SparkSession, root: str) -> DataFrame:
    """Coins that enter or leave the tracked list on each run day."""
    return studies.listing_churn(Lake(spark, root).raw("coins_markets_raw"))


def cap_weighted_index(spark: SparkSession, root: str) -> DataFrame:
    """Market index of the 50 largest coins, rebalanced on every snapshot day."""
    return studies.cap_weighted_index(Lake(spark, root).silver("market_snapshot"))


def trending_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Returns 1, 3, 7 and 14 days after coins trend, against the market's."""
    lake = Lake(spark, root)
    return studies.returns_after_trending(lake.silver("trending_coins"), analytics.daily_candles(lake.silver("hourly_timeseries")))


def restate_open_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candle history with candles first stored while forming replaced by finished ones."""
    return studies.finished_candles(Lake(spark, root).raw("ohlc_raw"))


def gold_freeze_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the stored daily market summary departs from a full rebuild, per market day."""
    return studies.frozen_summaries(Lake(spark, root).raw("coins_markets_raw"))


def wrap_history_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Candle and hourly history nested into landing envelopes, one per feed, coin and month."""
    from coinlake.sources.envelopes import wrap_history

    lake = Lake(spark, root)
    return wrap_history(lake.silver("ohlc_history"), lake.silver("hourly_timeseries"), lake.run)


def coin_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Beta, value at risk, expected shortfall and Sharpe ratio of each coin's daily returns."""
    return profiles.risk_profile(daily_candles_from_hourly(spark, root))


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Weekly returns of the fifth of coins that gained most last week, against all coins."""
    return profiles.momentum_backtest(daily_candles_from_hourly(spark, root))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per load and coin that hold only what was known by then, and the next day's return."""
    return profiles.point_in_time_features(Lake(spark, root).raw("market_chart_raw"))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each payload field is filled, empty or a number, per table and schema version."""
    lake = Lake(spark, root)
    items = {"coins_markets_raw": "payload", "trending_raw": "payload.coins", "global_raw": None}
    found = [profiles.field_profile(lake.raw(t), i).select(F.lit(t).alias("table_name"), "*") for t, i in items.items()]
    return reduce(DataFrame.unionByName, found)


def retract_run(spark: SparkSession, root: str) -> DataFrame:
    """The earliest market run withdrawn from silver and gold tables; returns the silver rows that changed."""
    from coinlake.plans import refresh, retract

    lake, work = Lake(spark, root), new_work_dir(spark, "retract_run")
    at = iso_ts("ingestion_timestamp")
    runs = lake.raw("coins_markets_raw").filter(at.isNotNull() & F.col("pipeline_run_id").isNotNull())
    first = runs.agg(F.min(F.struct(at.alias("at"), "pipeline_run_id")).alias("run")).first().run
    if first is None:
        return _empty(spark, "table_name string, coin_id string, row_time timestamp, action string, old_value double, new_value double")
    _merge_silver(lake, work, list(silver.SPECS), F.lit(True))
    refresh.refresh_changed(spark, work, lake.run)
    return retract.retract_run(spark, work, {name: lake.raw(name) for name in BRONZE_TABLES}, first.pipeline_run_id, RunContext())
