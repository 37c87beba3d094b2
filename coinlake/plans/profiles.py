"""Profiles of coins and payloads: risk figures, a momentum backtest, training rows free of
look-ahead, and how payload fields are filled per schema version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.functions.parsing import number
from coinlake.operators.dedupe import earliest_per_key
from coinlake.plans import silver

HOUR, DAY = 3600, 86_400


def _by_day(column: str, first: int, last: int):
    """Frame of a coin's rows from ``first`` to ``last`` days after the current one."""
    return Window.partitionBy("coin_id").orderBy(F.unix_date(column)).rangeBetween(first, last)


# --------------------------------------------------------------------------- risk


def risk_profile(candles: DataFrame) -> DataFrame:
    """Beta to the market, value at risk, expected shortfall and Sharpe ratio of daily returns.

    The market is the plain mean of all coins' returns of a day.  The tail is the lowest twentieth of a
    coin's returns, at least one.
    """
    before = F.max("close_price").over(_by_day("day", -1, -1))
    returns = candles.select("coin_id", "day", ((F.try_divide("close_price", before) - 1) * 100).alias("r")).filter("r is not null")
    market = returns.groupBy("day").agg(F.avg("r").alias("m"))
    figures = returns.join(market, "day").groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.when(F.count(F.lit(1)) > 1, F.try_divide(F.covar_pop("r", "m"), F.var_pop("m"))).alias("beta"),
        F.sort_array(F.collect_list("r")).alias("returns"),  # one number a day
        F.try_divide(F.avg("r"), F.stddev_samp("r")).alias("ratio"),
    )
    k = F.ceil(F.col("n_days") / 20).cast("int")
    at_risk = F.element_at("returns", k)
    tail = F.aggregate(F.slice("returns", F.lit(1), k), F.lit(0.0), lambda total, r: total + r) / k
    return figures.select(
        "coin_id", "n_days", "beta", at_risk.alias("value_at_risk_pct"),
        F.least(tail, at_risk).alias("expected_shortfall_pct"),  # rounding may lift a mean of equal returns
        (F.col("ratio") * F.sqrt(F.lit(365.0))).alias("sharpe_ratio"),
    )


# --------------------------------------------------------------------------- momentum


def momentum_backtest(candles: DataFrame, held_share: int = 5) -> DataFrame:
    """Weekly returns of holding the ``held_share``-th part of coins that gained most in the week before.

    Coins are chosen on Mondays by what was known then, and sold at their last close within the week.
    """
    past = F.max("close_price").over(_by_day("day", -7, -7))
    sold = F.last("close_price").over(_by_day("day", 0, 7))
    coins = candles.select("coin_id", "day", "close_price", past.alias("past"), sold.alias("sold"))
    eligible = coins.filter((F.weekday("day") == 0) & F.col("past").isNotNull()).select(
        F.col("day").alias("week_start"), "coin_id",
        (F.try_divide("close_price", "past") - 1).alias("gained"), (F.try_divide("sold", "close_price") - 1).alias("next"),
    )
    week = Window.partitionBy("week_start")
    ranked = eligible.select(
        "week_start", "next", F.row_number().over(week.orderBy(F.desc("gained"), "coin_id")).alias("place"),
        F.ceil(F.count(F.lit(1)).over(week) / held_share).alias("held"),
    )
    weeks = ranked.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("eligible"), F.any_value("held").alias("held"),
        (F.avg(F.when(F.col("place") <= F.col("held"), F.col("next"))) * 100).alias("strategy_return_pct"),
        (F.avg("next") * 100).alias("market_return_pct"),
    )
    so_far = Window.orderBy("week_start")  # one row a week
    level = lambda r: 100 * F.product(1 + F.col(r) / 100).over(so_far)
    return weeks.withColumn("strategy_level", level("strategy_return_pct")).withColumn("market_level", level("market_return_pct"))


# --------------------------------------------------------------------------- training rows


def point_in_time_features(bronze: DataFrame) -> DataFrame:
    """Per load and coin, the latest price known by then, its change over a week, and the next day's return.

    A coin's features change only with loads that brought rows of it.  They are computed for these
    and then repeated for the loads up to the coin's next, so no table is joined with itself by time
    alone.
    """
    spec = silver.SPECS["hourly_timeseries"]
    points = earliest_per_key(silver.clean_rows(spec, bronze), spec.keys).select(
        "coin_id", F.unix_seconds("hour_timestamp").alias("ts"), F.col("price_usd").alias("price"), F.col("bronze_loaded_at").alias("known")
    )
    loads = bronze.select(F.col("bronze_loaded_at").alias("known")).filter("known is not null").distinct()
    # One row a load, with its number and that of the last.
    loads = loads.select("known", F.row_number().over(Window.orderBy("known")).alias("load"), F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("loads"))

    coin = Window.partitionBy("coin_id").orderBy("load")
    states = points.groupBy("coin_id", "known").agg(F.max(F.struct("ts", "price")).alias("newest")).join(loads, "known").select(
        "coin_id", "known", "load", F.lead("load", 1).over(coin).alias("next_load"), "loads", F.max("newest").over(coin).alias("last")
    ).select("coin_id", "known", "load", F.coalesce(F.col("next_load") - 1, "loads").alias("until"), F.col("last.ts").alias("last_ts"), F.col("last.price").alias("last_price"))

    after = F.col("ts") - F.col("last_ts")
    ends = [-8 * DAY, -7 * DAY, DAY, DAY + HOUR - 1]
    days = F.array_distinct(F.array(*[F.floor((F.col("last_ts") + end) / DAY) for end in ends]))
    week_ago = after.between(-8 * DAY, -7 * DAY) & (F.col("p.known") <= F.col("s.known"))
    next_day = after.between(DAY, DAY + HOUR - 1)
    near = states.withColumn("day", F.explode(days)).alias("s").join(
        points.withColumn("day", F.floor(F.col("ts") / DAY)).alias("p"), ["coin_id", "day"]
    ).filter(week_ago | next_day).groupBy("coin_id", "load").agg(
        F.max_by("price", F.when(week_ago, F.col("ts"))).alias("before"), F.min_by("price", F.when(next_day, F.col("ts"))).alias("after")
    )
    repeated = states.join(near, ["coin_id", "load"], "left").drop("known").withColumn("load", F.explode(F.sequence("load", "until")))
    return repeated.join(loads, "load").select(
        F.col("known").alias("as_of"), "coin_id", F.timestamp_seconds("last_ts").alias("last_ts"), "last_price",
        ((F.unix_micros("known") / 1e6 - F.col("last_ts")) / HOUR).alias("age_hours"),
        ((F.col("last_price") / F.col("before") - 1) * 100).alias("return_7d_pct"),
        ((F.col("after") / F.col("last_price") - 1) * 100).alias("next_day_return_pct"),
    )


# --------------------------------------------------------------------------- payload fields


def _leaves(kind: T.DataType, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of all text fields of a struct, nested ones included."""
    if isinstance(kind, T.StructType):
        return [leaf for f in kind.fields for leaf in _leaves(f.dataType, (*path, f.name))]
    return [path] if isinstance(kind, T.StringType) else []


def field_profile(bronze: DataFrame, items: str | None = "payload") -> DataFrame:
    """Per schema version and text field of an item: items, and those filled, empty and numeric.

    ``items`` names a list in the table; without one, the payload is the only item.  Each envelope is
    reduced to its counts before copies of a file are told apart, so no payload is shuffled.
    """
    column = F.array("payload") if items is None else F.col(items)
    found = bronze.withColumn("items", F.when(F.col("payload").isNotNull(), column))
    kind = found.schema["items"].dataType.elementType

    def values(path: tuple[str, ...]) -> Column:
        leaf = lambda item: reduce(lambda column, name: column[name], path, item)
        return F.struct(F.lit(".".join(path)).alias("field"), F.transform("items", leaf).alias("values"))

    def times(found_in: Column, test) -> Column:
        return F.coalesce(F.size(F.filter(found_in, test)), F.lit(0)).cast("bigint")

    counts = F.transform(F.array(*map(values, _leaves(kind))), lambda f: F.struct(
        f["field"].alias("field"),
        times(f["values"], lambda v: v.isNotNull()).alias("filled"),
        times(f["values"], lambda v: v == "").alias("empty"),
        times(f["values"], lambda v: number(v).isNotNull()).alias("numeric"),
    ))
    profile = F.struct("schema_version", times(F.col("items"), lambda _: F.lit(True)).alias("items"), counts.alias("fields"))
    counted = found.select("source_file_path", "bronze_loaded_at", F.when(F.col("payload").isNotNull(), profile).alias("profile"))
    files = counted.groupBy("source_file_path").agg(F.min_by("profile", "bronze_loaded_at").alias("p")).filter("p is not null")
    return files.select("p.schema_version", "p.items", F.inline("p.fields")).groupBy("schema_version", "field").agg(
        *[F.sum(c).alias(c) for c in ("items", "filled", "empty", "numeric")]
    )
