"""Stored history nested back into the envelopes that a poller lands.

A new lake can so be filled from an existing one instead of the API: each coin's candles and hourly
points of a calendar month become one envelope.  Loading the landed documents gives the same
history, because numbers are written with all their digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.session import RunContext
from coinlake.sources.landing import write_landing

LISTS = "array<array<double>>"
CHART = {"prices": "price_usd", "market_caps": "market_cap_usd", "total_volumes": "volume_usd"}
CHART_TYPE = f"struct<{','.join(f'{name}: {LISTS}' for name in CHART)}>"
COINS_PER_RUN = 50
SCHEMA_VERSION = "1.0"


def _by_month(history: DataFrame, ts: str, values: list[str]) -> DataFrame:
    """Each coin's rows of a month as ``points``, ascending by time: epoch milliseconds, then ``values``."""
    point = F.struct(*[c.cast("double").alias(n) for n, c in [("ms", F.unix_millis(ts)), *((v, F.col(v)) for v in values)]])
    month = F.trunc(ts, "month").alias("month")
    return history.groupBy("coin_id", month).agg(F.sort_array(F.collect_list(point)).alias("points"))


def _lists(*fields: str) -> Column:
    return F.transform("points", lambda p: F.array(p["ms"], *[p[f] for f in fields]))


def wrap_history(candles: DataFrame, hourly: DataFrame, run: RunContext, coins_per_run: int = COINS_PER_RUN) -> DataFrame:
    """One envelope per feed, coin and month with stored rows.

    ``candles`` holds lists of time, open, high, low and close; ``chart`` three lists of time and
    value.  A missing value stays NULL in its place, so the three lists keep their alignment.
    """
    prices = ["open_price", "high_price", "low_price", "close_price"]
    of_candles = _by_month(candles, "ohlc_timestamp", prices).select(
        F.lit("ohlc").alias("source_endpoint"), "coin_id", "month", _lists(*prices).alias("candles"), F.lit(None).cast(CHART_TYPE).alias("chart")
    )
    of_hours = _by_month(hourly, "hour_timestamp", list(CHART.values())).select(
        F.lit("market_chart").alias("source_endpoint"), "coin_id", "month", F.lit(None).cast(LISTS).alias("candles"),
        F.struct(*[_lists(value).alias(name) for name, value in CHART.items()]).alias("chart"),
    )
    return of_candles.unionByName(of_hours).select(
        "source_endpoint", "coin_id", "month",
        F.lit(run.run_ts.isoformat()).alias("ingestion_timestamp"), F.lit(run.run_id).alias("pipeline_run_id"),
        F.lit(coins_per_run).cast("bigint").alias("top_n_coins_config"), F.lit(SCHEMA_VERSION).alias("schema_version"),
        "candles", "chart",
    )


def land_history(envelopes: DataFrame, root: str) -> DataFrame:
    """Write the envelopes of ``wrap_history`` as landing documents under ``root``, in folders by month.

    Like ``write_landing``, it writes when the returned table of files is evaluated.
    """
    return write_landing(
        envelopes.filter("source_endpoint = 'ohlc'").withColumn("payload", F.col("candles")), root, F.col("month")
    ).unionByName(write_landing(
        envelopes.filter("source_endpoint = 'market_chart'").withColumn("payload", F.col("chart")), root, F.col("month"), F.size("chart.prices")
    ))
