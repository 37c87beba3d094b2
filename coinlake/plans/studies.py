"""Market studies: an index, dominance trends, listing changes, returns after trending, and audits
of values that insert-only tables froze.

Windows over whole calendars run on tables with one row per day; everything that grows with coins
or fetches is grouped by coin or date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.parsing import iso_date, to_int
from coinlake.operators import series as S
from coinlake.operators.dedupe import LOAD_ORDER, earliest_per_key
from coinlake.plans import silver

HORIZONS = [1, 3, 7, 14]


def _day(date: str) -> Column:
    return F.unix_date(F.col(date))


def _calendar(df: DataFrame, date: str) -> DataFrame:
    """Each date of ``df`` with the dates present before and after it."""
    w = Window.orderBy(date)
    return df.select(date).distinct().select(date, F.lag(date).over(w).alias("prev_date"), F.lead(date).over(w).alias("next_date"))


def dominance_trend(daily: DataFrame) -> DataFrame:
    """Change of each share against the last row at least one day, and at least a week, before."""
    shares = ["btc_dominance_pct", "eth_dominance_pct", "altcoin_dominance_pct"]

    def base(days: int) -> Column:
        w = Window.orderBy(_day("stats_date")).rangeBetween(Window.unboundedPreceding, -days)
        return F.last(F.struct("stats_date", *shares)).over(w)

    d = daily.select("stats_date", *shares, base(1).alias("d"), base(7).alias("w"))
    d = d.select(
        "stats_date", *shares, F.col("d.stats_date").alias("prev_date"), F.col("w.stats_date").alias("week_date"),
        *[(F.col(s) - F.col(f"d.{s}")).alias(s.replace("dominance_pct", "change_1d")) for s in shares],
        *[(F.col(s) - F.col(f"w.{s}")).alias(s.replace("dominance_pct", "change_7d")) for s in shares[:2]],
    )
    by_move = Window.orderBy(F.abs("altcoin_change_1d").desc_nulls_last(), "stats_date")
    return d.withColumn("altcoin_move_rank", F.when(F.col("altcoin_change_1d").isNotNull(), F.row_number().over(by_move)))


def listing_churn(markets: DataFrame) -> DataFrame:
    """Coins listed on a run day but not on the one before it, or the reverse, with their best rank."""
    entries = markets.select(iso_date("ingestion_timestamp").alias("run_date"), F.explode("payload").alias("c"))
    listed = entries.select("run_date", F.col("c.id").alias("coin_id"), to_int("c.market_cap_rank").alias("rank"))
    listed = listed.filter("run_date is not null and coin_id is not null").groupBy("run_date", "coin_id").agg(F.min("rank").alias("rank"))
    # A coin speaks for its own day and for the next run day; one that speaks once only has changed.
    days = _calendar(listed, "run_date")
    told = listed.join(days, "run_date").select("coin_id", "rank", F.explode(F.array(
        F.struct(F.col("run_date").alias("day"), F.lit("entered").alias("event")),
        F.struct(F.col("next_date").alias("day"), F.lit("left").alias("event")),
    )).alias("t")).filter("t.day is not null")
    changed = told.groupBy(F.col("t.day").alias("run_date"), "coin_id").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("t.event").alias("event"), F.any_value("rank").alias("rank")
    ).filter("n = 1")
    return changed.join(days.filter("prev_date is not null"), "run_date").select(
        "run_date", "coin_id", "event", "rank", F.col("prev_date").alias("prev_run_date")
    )


def cap_weighted_index(snapshots: DataFrame, n: int = 50) -> DataFrame:
    """Index of the ``n`` largest coins of each snapshot day, held until the next, from a level of 100."""
    days = _calendar(snapshots, "snapshot_date")
    largest = S.top_n_per_group(snapshots, "snapshot_date", "market_cap_usd", "coin_id", n, "place")
    held = largest.join(days, "snapshot_date").select(
        F.col("next_date").alias("snapshot_date"), "coin_id", F.col("current_price_usd").alias("price_before"), F.col("market_cap_usd").alias("weight")
    )
    priced = held.join(snapshots.select("snapshot_date", "coin_id", "current_price_usd"), ["snapshot_date", "coin_id"], "left")
    change = (F.col("current_price_usd") / F.col("price_before") - 1) * 100
    returns = priced.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("held"), F.count("current_price_usd").alias("priced"),
        F.try_divide(F.sum(change * F.col("weight")), F.sum(F.when(change.isNotNull(), F.col("weight").cast("double")))).alias("change"),
    )
    change = F.when(F.col("prev_date").isNotNull(), F.coalesce("change", F.lit(0.0)))
    level = F.product(1 + F.coalesce(F.col("index_return_pct"), F.lit(0.0)) / 100).over(Window.orderBy("snapshot_date"))
    return days.join(returns, "snapshot_date", "left").select(
        "snapshot_date", "prev_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("held", "priced")], change.alias("index_return_pct")
    ).withColumn("index_level", 100 * level)


def returns_after_trending(trending: DataFrame, candles: DataFrame, horizons: list[int] = HORIZONS) -> DataFrame:
    """Mean return of coins some days after they trend, and of all coins over the same days."""
    def later(days: int) -> Column:
        return F.max("close_price").over(Window.partitionBy("coin_id").orderBy(_day("day")).rangeBetween(days, days))

    closes = candles.select("coin_id", "day", "close_price", F.array(*[F.struct(F.lit(h).alias("h"), later(h).alias("close")) for h in horizons]).alias("later"))
    gain = (F.col("l.close") - F.col("close_price")) / F.col("close_price") * 100
    returns = closes.withColumn("l", F.explode("later")).select("coin_id", "day", F.col("l.h").alias("horizon_days"), gain.alias("gain")).filter("gain is not null")
    market = returns.groupBy("day", "horizon_days").agg(F.avg("gain").alias("market"))
    events = trending.select("coin_id", F.col("trend_run_date").alias("day")).join(returns, ["coin_id", "day"]).join(market, ["day", "horizon_days"])
    found = events.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("events"), F.avg("gain").alias("mean_return_pct"), F.avg("market").alias("mean_market_pct"),
        F.count_if(F.col("gain") > F.col("market")).alias("beat_market"),
    )
    asked = trending.sparkSession.createDataFrame([(h,) for h in horizons], "horizon_days int")
    return asked.join(found, "horizon_days", "left").fillna(0, ["events", "beat_market"])


def finished_candles(bronze: DataFrame) -> DataFrame:
    """Each stored candle with the values it had once finished.

    The last candle of a fetch is still forming.  The earliest finished copy counts, or the latest
    forming one if no fetch reports the candle finished; ``was_restated`` tells whether it differs
    from the first copy loaded, which an insert-only table keeps.
    """
    prices = ["open_price", "high_price", "low_price", "close_price"]
    order = F.struct(*LOAD_ORDER)
    finished = F.col("ohlc_timestamp") < F.col("last_timestamp")
    copies = silver.clean_rows(silver.SPECS["ohlc_history"], bronze).select(
        "coin_id", "ohlc_timestamp", F.struct(*prices).alias("prices"), order.alias("loaded"), finished.alias("finished")
    )
    best = copies.groupBy("coin_id", "ohlc_timestamp").agg(
        F.min_by("prices", "loaded").alias("first"),
        F.min_by("prices", F.when(F.col("finished"), F.col("loaded"))).alias("done"),
        F.max_by("prices", "loaded").alias("latest"),
        F.bool_or("finished").alias("is_finished"),
    ).withColumn("now", F.when(F.col("is_finished"), F.col("done")).otherwise(F.col("latest")))
    return best.select("coin_id", "ohlc_timestamp", *[f"now.{p}" for p in prices], "is_finished", (~F.col("now").eqNullSafe(F.col("first"))).alias("was_restated"))


def frozen_summaries(markets: DataFrame) -> DataFrame:
    """Per market day, how the daily summary stored batch by batch departs from one built at the end.

    A summary row is stored when its coin is first loaded and ranks it among the coins known by
    then.  Each coin is therefore repeated for every later batch that brought coins of its day, and
    flags and shares are computed once per day and batch: the first are those stored, the last
    those of a rebuild.
    """
    spec = silver.SPECS["market_snapshot"]
    coins = earliest_per_key(silver.clean_rows(spec, markets), spec.keys).select(
        "snapshot_date", "coin_id", "market_cap_usd", "price_change_pct_24h", F.col("bronze_loaded_at").alias("stored_at")
    )
    batches = coins.groupBy("snapshot_date").agg(F.collect_set("stored_at").alias("batches"))
    seen = coins.join(batches, "snapshot_date").withColumn("as_of", F.explode(F.filter("batches", lambda b: b >= F.col("stored_at"))))
    by = ["snapshot_date", "as_of"]
    state = F.struct(
        S.flag_top_n("price_change_pct_24h", by, "coin_id").alias("gainer"),
        S.flag_bottom_n("price_change_pct_24h", by, "coin_id").alias("loser"),
        S.share_of_total("market_cap_usd", by).alias("share"),
    )
    rows = seen.select(*by, "coin_id", "stored_at", F.array_min("batches").alias("first_batch"), state.alias("state")).groupBy("snapshot_date", "coin_id").agg(
        F.min_by("state", "as_of").alias("stored"), F.max_by("state", "as_of").alias("rebuilt"), F.any_value(F.col("stored_at") > F.col("first_batch")).alias("late")
    )
    s, r = F.col("stored"), F.col("rebuilt")
    stale = (s.gainer != r.gainer) | (s.loser != r.loser) | (F.abs(s.share - r.share) > 1e-6 * F.abs(r.share))
    return rows.groupBy(F.col("snapshot_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("coins"), F.count_if("late").alias("late_coins"),
        F.count_if(s.gainer).alias("stored_gainers"), F.count_if(s.loser).alias("stored_losers"),
        F.sum(s.share).alias("stored_share_pct"), F.count_if(stale).alias("stale_rows"),
    )
