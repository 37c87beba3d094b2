"""End-to-end runs: refresh gold and KPI tables, and the scheduled daily refresh.

Layout under a lake folder: ``<lake>/<silver table>``, ``<lake>/gold/<table>``,
``<lake>/kpi/<table>``, ``<lake>/bookmarks``, ``<lake>/silver_run_log``, and
``<lake>/bronze/<table>`` for files ingested by the run.  Read silver and KPI tables with
``sources.versions.read_current`` and gold tables with ``plans.refresh.read_gold``.  Gold tables are
read back from storage before the KPI slices are derived from them, so each stage starts from
committed files and a lost executor never forces a recomputation of earlier stages.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinlake.plans import gold, silver
from coinlake.plans.refresh import read_gold
from coinlake.plans.reports import BronzeValidationError, validate_bronze
from coinlake.plans.retract import accepted
from coinlake.schemas import BRONZE_TABLE, FEEDS, GOLD_KEYS, bronze_schema
from coinlake.session import RunContext, prepare
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.sources.bronze import read_table
from coinlake.sources.tables import append_rows, merge_new, path_exists
from coinlake.sources.versions import compact, folder_of, publish, read_current

log = logging.getLogger(__name__)

RUN_LOG_DDL = (
    "run_id string, logged_at timestamp, table_name string, rows_transformed bigint, rows_before bigint, rows_inserted bigint, rows_after bigint"
)
# Tables that grow large, with the keys that readers filter on.
COMPACTED = {
    "daily_market_summary": ["coin_id", "summary_date"], "ohlc_enriched": ["coin_id", "ohlc_timestamp"],
    "trending_enriched": ["coin_id", "trend_run_date"], "global_daily": ["stats_date"],
    "kpi_volatility": ["coin_id", "ohlc_date"], "kpi_price_trends": ["coin_id", "hour_timestamp"],
}
SUMMARY_DDL = "stage string, table_name string, rows_before bigint, rows_written bigint, rows_after bigint"


def _log_build(spark: SparkSession, lake: str, run: RunContext, entry: tuple) -> None:
    """Append one table build to ``<lake>/gold_run_log``; a refresh never fails for its log."""
    try:
        rows = spark.createDataFrame([(run.run_id, run.run_ts, *entry)], RUN_LOG_DDL)
        append_rows(rows.coalesce(1), f"{lake}/gold_run_log")
    except Exception:
        log.exception("%s: could not log the build", entry[0])


def _rows_before(spark: SparkSession, path: str) -> int:
    return read_current(spark, path).count() if path_exists(spark, path) else 0


def refresh_gold(spark: SparkSession, lake: str, run: RunContext) -> list[tuple]:
    """Merge the four gold history tables from all of silver, then replace the five KPI
    tables, in dependency order.  Returns one summary row per table.

    History tables gain new keys only; KPI tables change as a whole once their new content is
    complete.  Every build is logged, and the large tables are compacted when small files pile up.
    """
    prepare(spark)
    s = {t: read_current(spark, f"{lake}/{t}") for t in silver.SPECS}
    built = {
        "daily_market_summary": gold.daily_market_summary(s["market_snapshot"], run),
        "ohlc_enriched": gold.ohlc_enriched(s["ohlc_history"], run),
        "trending_enriched": gold.trending_enriched(s["trending_coins"], s["market_snapshot"], run),
        "global_daily": gold.global_daily(s["global_stats"], run),
    }
    summary = []

    def done(stage: str, name: str, transformed: int, before: int, inserted: int, after: int) -> None:
        _log_build(spark, lake, run, (name, transformed, before, inserted, after))
        if name in COMPACTED:
            compact(spark, f"{lake}/{stage}/{name}", COMPACTED[name])
        summary.append((stage, name, before, inserted, after))

    for name, df in built.items():
        offered = Observation(f"{name}_offered")
        counted = df.observe(offered, F.count(F.lit(1)).alias("n"))
        path = f"{lake}/gold/{name}"
        stats = merge_new(spark, counted, folder_of(spark, path), GOLD_KEYS[name])
        done("gold", name, int(offered.get["n"]), stats.rows_before, stats.rows_inserted, stats.rows_after)
    g = {name: read_gold(spark, lake, name) for name in built}
    kpis = {
        "kpi_market_overview": gold.kpi_market_overview(g["daily_market_summary"], g["global_daily"]),
        "kpi_gainers_losers": gold.kpi_gainers_losers(g["daily_market_summary"]),
        "kpi_volatility": gold.kpi_volatility(g["ohlc_enriched"], s["market_snapshot"]),
        "kpi_trending_widget": gold.kpi_trending_widget(g["trending_enriched"]),
        "kpi_price_trends": gold.kpi_price_trends(s["hourly_timeseries"], s["market_snapshot"], g["global_daily"]),
    }
    for name, df in kpis.items():
        path = f"{lake}/kpi/{name}"
        before, n = _rows_before(spark, path), publish(df, path)
        done("kpi", name, n, before, n, n)
    return summary


def bronze_tables(spark: SparkSession, history_root: str | None, lake: str) -> dict[str, DataFrame]:
    """Each bronze table as the shipped history (if any) plus the rows this lake ingested."""
    out = {}
    for feed in FEEDS:
        name = BRONZE_TABLE[feed]
        parts = []
        if history_root is not None:
            parts.append(read_table(spark, history_root, name))
        if path_exists(spark, f"{lake}/bronze/{name}"):
            parts.append(spark.read.parquet(f"{lake}/bronze/{name}"))
        if not parts:  # a feed that never landed
            parts.append(spark.createDataFrame([], bronze_schema(feed)))
        out[name] = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out


def daily_refresh(spark: SparkSession, landing_roots: str | list[str], history_root: str | None, lake: str, run: RunContext) -> DataFrame:
    """The scheduled run: drain landing files into bronze, validate bronze, load the five
    silver tables incrementally through the bookmarks, then refresh gold and KPI tables.

    Rows of withdrawn runs are left out.  Every stage is restartable: ingestion is checkpointed, silver merges are insert-only
    and bookmarks move after their merge, gold merges are insert-only and KPI tables are
    replaced whole.
    """
    from coinlake.streaming import ingest

    prepare(spark)
    summary = []
    results = ingest.ingest_all(spark, landing_roots, f"{lake}/bronze", f"{lake}/_checkpoints/landing", run.run_ts)
    for feed, r in results.items():
        summary.append(("bronze", BRONZE_TABLE[feed], None, r.rows_appended, None))
    tables = bronze_tables(spark, history_root, lake)
    report = validate_bronze(spark, tables, raise_on_fail=False).collect()
    failed = [r["table_name"] for r in report if r["status"] == "FAIL"]
    if failed:
        raise BronzeValidationError(f"bronze validation failed for: {', '.join(failed)}")

    store = BookmarkStore(spark, f"{lake}/bookmarks")
    if not store.exists() and history_root is not None:
        store.seed(read_table(spark, history_root, "bronze_watermarks"))
    for table, spec in silver.SPECS.items():
        res = silver.load_silver(
            spark, spec, accepted(tables[spec.source], lake), f"{lake}/{table}", store, run,
            metrics_path=f"{lake}/silver_run_log",
        )
        summary.append(("silver", table, None, res.inserted_rows, None))
    if all(path_exists(spark, f"{lake}/{t}") for t in silver.SPECS):
        summary.extend(refresh_gold(spark, lake, run))
    else:
        log.warning("gold refresh skipped: some silver tables were never loaded")
    return spark.createDataFrame(summary, SUMMARY_DDL)

