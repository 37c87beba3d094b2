"""Per-date rankings and per-asset time-series windows.

Per-asset windows are partitioned by the asset id and ordered by time.  They run on silver
tables, which hold one row per asset and time point, so a partition's length is bounded by
the covered time span and the series resolution, not by how often an asset was fetched: the
repeated fetches of a hot asset are collapsed by the deduplication before any window runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.sources.bronze import greatest

DAY_MICROS = 86_400_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_top_n(metric: str, by: str, tie: str, n: int = 5) -> Column:
    """True for the first ``n`` rows of each ``by`` group by ``metric`` descending, NULLs
    last, ties broken by ``tie``."""
    w = Window.partitionBy(by).orderBy(F.col(metric).desc_nulls_last(), F.col(tie).asc())
    return F.row_number().over(w) <= n


def flag_bottom_n(metric: str, by: str, tie: str, n: int = 5) -> Column:
    """True for the first ``n`` rows of each group by ``metric`` ascending, NULLs first."""
    w = Window.partitionBy(by).orderBy(F.col(metric).asc_nulls_first(), F.col(tie).asc())
    return F.row_number().over(w) <= n


def share_of_total(value: str, by: str) -> Column:
    """``value`` as a percent of its group's total."""
    return F.try_divide(F.col(value), F.sum(value).over(Window.partitionBy(by))) * 100


def rank_within(metric: str, by: str) -> Column:
    """Rank per group by ``metric`` descending, NULLs last; ties share a rank, gaps follow."""
    return F.rank().over(Window.partitionBy(by).orderBy(F.col(metric).desc_nulls_last()))


def _series(key: str, ts: str) -> Window:
    return Window.partitionBy(key).orderBy(F.col(ts))


def rolling_mean(value: str, key: str, ts: str, days: int) -> Column:
    """Mean of ``value`` over ``[t - days, t]`` (both ends included) of the same asset."""
    w = Window.partitionBy(key).orderBy(F.unix_micros(F.col(ts))).rangeBetween(-days * DAY_MICROS, 0)
    return F.avg(value).over(w)


def period_return(value: str, key: str, ts: str) -> Column:
    """Percent change against the previous row of the asset; NULL first or when prev <= 0."""
    prev = F.lag(value, 1).over(_series(key, ts))
    return F.when(prev > 0, (F.col(value) - prev) / prev * 100)


def rolling_volatility(ret: str, key: str, ts: str, rows: int = 30, periods_per_year: int = 365) -> Column:
    """Sample standard deviation of the last ``rows`` returns (this one included), annualised
    with ``sqrt(periods_per_year)``; NULL with fewer than two non-NULL returns."""
    w = _series(key, ts).rowsBetween(-(rows - 1), 0)
    return F.stddev_samp(ret).over(w) * math.sqrt(periods_per_year)


SLICE_SECONDS = 7 * 86400
BLOCK_ROWS = 50_000


def in_blocks(df: DataFrame, key: str, ts: str, lookback: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` cut into blocks of consecutive rows of each ``key``, so that windows over a long series
    run in several tasks.

    Adds ``_block``, and ``_lead_in`` for rows repeated from the block before: at least the last
    ``lookback`` ones.  Windows over ``(key, _block)`` that reach back ``lookback`` rows then give
    each row what they would give over the whole series; drop the lead-in afterwards.

    Only weekly row counts are compared to cut a series.  A block holds more rows than the largest
    week and ``lookback`` together, so the one before it always has enough of them.
    """
    week = F.floor(F.unix_seconds(F.col(ts)) / SLICE_SECONDS).alias("_week")
    of_key, so_far = Window.partitionBy(key), Window.partitionBy(key).orderBy("_week")
    size = F.greatest(F.lit(block_rows), F.max("_n").over(of_key) + lookback)
    weeks = df.groupBy(key, week).agg(F.count(F.lit(1)).alias("_n")).withColumn("_end", F.sum("_n").over(so_far))
    weeks = weeks.withColumn("_block", F.floor((F.col("_end") - F.col("_n")) / size))
    rows_after = F.max("_end").over(Window.partitionBy(key, "_block")) - F.col("_end")
    leads = (rows_after < lookback) & (F.col("_block") < F.max("_block").over(of_key))
    own, following = (F.struct((F.col("_block") + i).alias("_block"), F.lit(i > 0).alias("_lead_in")) for i in (0, 1))
    weeks = weeks.select(key, "_week", F.when(leads, F.array(own, following)).otherwise(F.array(own)).alias("_places"))
    placed = df.withColumn("_week", week).join(weeks, [key, "_week"], "left")
    # Rows without a key or time match no week and stay in one block.
    alone = F.array(F.struct(F.lit(None).cast("bigint").alias("_block"), F.lit(False).alias("_lead_in")))
    return placed.select(*df.columns, F.inline(F.coalesce("_places", alone)))


def volume_spikes(
    df: DataFrame, key: str, ts: str, value: str, lookback: int = 168, multiplier: float = 2.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add the trailing mean of ``value`` over this row and ``lookback`` preceding rows, the
    spike threshold, and the spike flag (false when the mean is NULL or <= 0, NULL when only
    the value is NULL).  ``df`` is read twice, so it should be a stored table."""
    w = Window.partitionBy(key, "_block").orderBy(ts).rowsBetween(-lookback, 0)
    out = in_blocks(df, key, ts, lookback, block_rows).withColumn("avg_volume_7d", F.avg(value).over(w))
    out = out.filter("NOT _lead_in").drop("_block", "_lead_in").withColumn("spike_threshold", F.col("avg_volume_7d") * multiplier)
    mean = F.col("avg_volume_7d")
    flag = F.when(mean.isNull() | (mean <= 0), F.lit(False)).otherwise(
        F.col(value) > F.col("spike_threshold")
    )
    return out.withColumn("is_volume_spike", flag)


def top_n_per_group(df: DataFrame, by: str, metric: str, tie: str, n: int, rank_name: str) -> DataFrame:
    """The first ``n`` rows per ``by`` by ``metric`` descending (ties by ``tie``), with their
    1-based position.  Planned with a partial group limit before the shuffle."""
    w = Window.partitionBy(by).orderBy(F.col(metric).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def latest_slice(df: DataFrame, date_col: str) -> DataFrame:
    """Rows on the table-wide greatest ``date_col`` (not the latest per asset)."""
    return df.filter(F.col(date_col) == greatest(df, date_col))


def trailing_days(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Rows with ``date_col`` >= greatest date - ``days`` (so up to ``days`` + 1 dates)."""
    return df.filter(F.col(date_col) >= F.date_sub(greatest(df, date_col), days))
