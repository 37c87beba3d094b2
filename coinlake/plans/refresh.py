"""Incremental refresh of the gold history tables.

Gold rows depend on rows around them: a day's shares on all coins of the day, a candle's means on the
30 days before it, a trending coin's flag on that day's market list.  After a load, also of late data,
only rows that depend on new silver rows are computed again, with the lead-in that their windows need.

New gold rows are appended to ``<lake>/gold/<table>``.  Recomputed ones are appended to
``<lake>/gold/<table>_updates``; ``read_gold`` shows the latest of each.  Silver rows count as new if
they were processed after the newest row of the gold table, so a refresh needs no bookmark, and one
that stopped half-way is simply run again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.operators.quality import require_schema
from coinlake.operators.series import DAY_MICROS
from coinlake.plans import gold
from coinlake.schemas import GOLD_KEYS, SILVER_COLUMNS
from coinlake.session import RunContext, as_utc, new_work_dir, prepare
from coinlake.sources.bronze import max_of
from coinlake.sources.tables import append_rows, path_exists
from coinlake.sources.versions import folder_of, read_current

WINDOW_DAYS = 30  # the longest window of candle measures
SOURCES = {
    "daily_market_summary": "market_snapshot", "ohlc_enriched": "ohlc_history", "trending_enriched": "trending_coins", "global_daily": "global_stats",
}


def read_gold(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """A gold history table with its latest recomputed rows in place of the first ones."""
    first = read_current(spark, f"{lake}/gold/{name}")
    updates = f"{lake}/gold/{name}_updates"
    if not path_exists(spark, updates):
        return first
    keys = GOLD_KEYS[name]
    newest = Window.partitionBy(*keys).orderBy(F.desc("gold_processed_timestamp"))
    latest = read_current(spark, updates).withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n")
    return first.join(latest.select(*keys), keys, "left_anti").select(*first.columns).unionByName(latest)


def _fresh(silver: DataFrame, since: _dt.datetime | None) -> DataFrame:
    return silver if since is None else silver.filter(F.col("silver_processed_timestamp") > F.lit(since))


def _between(df: DataFrame, column: str, dates: DataFrame, of: str) -> DataFrame | None:
    """Rows of ``df`` within the range of ``dates``, as literals that reach the scan; None without dates."""
    low, high = (as_utc(x) for x in dates.agg(F.min(of), F.max(of)).first())
    return None if low is None else df.filter(F.col(column).between(F.lit(low), F.lit(high)))


def changed_summaries(snapshots: DataFrame, since: _dt.datetime | None, run: RunContext) -> DataFrame | None:
    """All rows of the market days that have a new row."""
    new = _fresh(snapshots, since)
    near = _between(snapshots, "snapshot_date", new, "snapshot_date")
    if near is None:
        return None
    days = near.join(new.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
    inserted = new.select("coin_id", F.col("snapshot_date").alias("summary_date"), F.lit("inserted").alias("change"))
    return gold.daily_market_summary(days, run).join(inserted, GOLD_KEYS["daily_market_summary"], "left")


def changed_candles(candles: DataFrame, since: _dt.datetime | None, run: RunContext) -> DataFrame | None:
    """New candles, the candle after each, and those within 30 days after one."""
    at = F.unix_micros("ohlc_timestamp")
    starts = _fresh(candles, since).groupBy("coin_id").agg(F.min("ohlc_timestamp").alias("_start"))
    earliest = as_utc(starts.agg(F.min("_start")).first()[0])
    if earliest is None:
        return None
    lead_in = F.col("_start") - F.make_dt_interval(F.lit(WINDOW_DAYS))
    near = candles.filter(F.col("ohlc_timestamp") >= F.lit(earliest - _dt.timedelta(days=WINDOW_DAYS))).join(starts, "coin_id").filter(F.col("ohlc_timestamp") >= lead_in)
    near = near.select(*candles.columns)
    # A return needs the candle before, which may lie further back if the coin has a gap there.
    alone = near.groupBy("coin_id").agg(F.min("ohlc_timestamp").alias("_first")).join(starts, "coin_id").filter("_first = _start")
    if since is not None and not alone.isEmpty():
        older = candles.join(alone.select("coin_id", "_start"), "coin_id").filter(F.col("ohlc_timestamp") < lead_in)
        before = older.groupBy("coin_id").agg(F.max_by(F.struct(*candles.columns), "ohlc_timestamp").alias("c")).select("c.*")
        near = near.unionByName(before)

    earlier = Window.partitionBy("coin_id").orderBy("ohlc_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    is_new = F.lit(True) if since is None else F.col("silver_processed_timestamp") > F.lit(since)
    marked = near.select(
        "coin_id", "ohlc_timestamp", is_new.alias("_new"), (at - F.max(F.when(is_new, at)).over(earlier) <= WINDOW_DAYS * DAY_MICROS).alias("_soon"),
        F.last(is_new).over(earlier).alias("_next"),
    )
    touched = marked.filter("_new OR _soon OR _next").select("coin_id", "ohlc_timestamp", F.when(F.col("_new"), "inserted").alias("change"))
    return gold.ohlc_enriched(near, run).join(touched, GOLD_KEYS["ohlc_enriched"])


def changed_trending(trending: DataFrame, snapshots: DataFrame, known: DataFrame | None, since: _dt.datetime | None, run: RunContext) -> DataFrame | None:
    """New trending coins, and known ones that a new market row puts into their day's list."""
    new, parts = _fresh(trending, since), []
    listed = _between(snapshots, "snapshot_date", new, "trend_run_date")
    if listed is not None:
        parts.append(gold.trending_enriched(new, listed, run).withColumn("change", F.lit("inserted")))
    if known is not None:
        late = _fresh(snapshots, since).select("coin_id", F.col("snapshot_date").alias("trend_run_date"))
        flagged = known.filter("NOT is_also_top50").join(late, ["coin_id", "trend_run_date"], "left_semi")
        stamp = {"is_also_top50": F.lit(True), "gold_processed_timestamp": F.lit(run.run_ts), "change": F.lit(None).cast("string")}
        parts.append(flagged.withColumns(stamp).select(*known.columns, "change"))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def changed_global(stats: DataFrame, since: _dt.datetime | None, run: RunContext) -> DataFrame:
    return gold.global_daily(_fresh(stats, since), run).withColumn("change", F.lit("inserted"))


def refresh_changed(spark: SparkSession, lake: str, run: RunContext) -> dict[str, DataFrame]:
    """Bring the four gold history tables in line with silver; returns the rows written to each, with
    ``change``: ``inserted`` or ``updated``.

    All silver tables are checked against their contracts before anything is written.  ``run`` must be
    later than the last load.  Without new silver rows nothing is written.
    """
    prepare(spark)
    silver = {t: require_schema(read_current(spark, f"{lake}/{t}"), SILVER_COLUMNS[t], t) for t in SILVER_COLUMNS if t != "hourly_timeseries"}
    work, written = new_work_dir(spark, "refresh_changed"), {}
    for name, source in SOURCES.items():
        path = f"{lake}/gold/{name}"
        stored = read_current(spark, path) if path_exists(spark, path) else None
        since = None if stored is None else max_of(stored, "gold_processed_timestamp")
        if name == "daily_market_summary":
            changed = changed_summaries(silver[source], since, run)
        elif name == "ohlc_enriched":
            changed = changed_candles(silver[source], since, run)
        elif name == "trending_enriched":
            changed = changed_trending(silver[source], silver["market_snapshot"], None if stored is None else read_gold(spark, lake, name), since, run)
        else:
            changed = changed_global(silver[source], since, run)
        if changed is None:
            continue
        changed.fillna("updated", ["change"]).write.parquet(f"{work}/{name}")
        written[name] = spark.read.parquet(f"{work}/{name}")
        # Updates first: new rows move the mark that the next refresh starts from.
        for change, target in (("updated", folder_of(spark, f"{path}_updates")), ("inserted", folder_of(spark, path))):
            rows = written[name].filter(F.col("change") == change).drop("change")
            if not rows.isEmpty():
                append_rows(rows, target)
    return written
