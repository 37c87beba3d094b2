"""Joins between tables of different feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.operators.series import latest_slice


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Past the limit the join is left to the planner (sort-merge or shuffled hash join, with
    adaptive execution switching to a broadcast if the runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flag_membership(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether ``right`` has a row with the same keys (never NULL)."""
    marks = right.select(*[F.col(r).alias(l) for l, r in zip(left_keys, right_keys)]).distinct()
    marks = marks.withColumn("_hit", F.lit(True))
    return left.join(marks, on=left_keys, how="left").withColumn(
        name, F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def latest_names(snapshots: DataFrame) -> DataFrame:
    """``(coin_id, latest_name)`` from the snapshots of the table-wide latest date."""
    on_latest = latest_slice(snapshots.select("coin_id", "name", "snapshot_date"), "snapshot_date")
    return on_latest.groupBy("coin_id").agg(F.first("name").alias("latest_name"))


def attach_names(df: DataFrame, snapshots: DataFrame, name_col: str = "coin_name") -> DataFrame:
    """Add the asset's name on the latest snapshot date; an asset absent there keeps its id."""
    names = latest_names(snapshots)
    return df.join(names, "coin_id", "left").withColumn(
        name_col, F.coalesce(F.col("latest_name"), F.col("coin_id"))
    ).drop("latest_name")


def attach_daily_context(df: DataFrame, daily: DataFrame, ts_col: str, fields: dict[str, str], max_days: int = 200_000) -> DataFrame:
    """Left-join rows to the one-row-per-date table ``daily`` on the UTC date of ``ts_col``.

    Exact date match, not as-of: a date without a daily row gives NULLs.  ``daily`` has one
    row per calendar date, so it is broadcast once its row count is checked against
    ``max_days``.
    """
    ctx = daily.select(F.col("stats_date").alias("_ctx_date"), *[F.col(s).alias(t) for s, t in fields.items()])
    ctx = broadcast_if_small(ctx, max_days)
    return df.join(ctx, F.to_date(F.col(ts_col)) == F.col("_ctx_date"), "left").drop("_ctx_date")


def latest_context(daily: DataFrame, fields: dict[str, str]) -> list[Column]:
    """Literal columns holding ``fields`` of the row with the greatest ``stats_date``.

    One row is fetched to the driver and folded into the plan as constants, so every row of
    the other side gets the values without a join; NULLs when ``daily`` is empty.
    """
    row = daily.orderBy(F.col("stats_date").desc()).select(*fields.keys()).limit(1).collect()
    types = dict(daily.select(*fields.keys()).dtypes)
    out = []
    for src, tgt in fields.items():
        value = row[0][src] if row else None
        out.append(F.lit(value).cast(types[src]).alias(tgt))
    return out
