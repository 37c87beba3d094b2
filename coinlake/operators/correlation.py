"""Pairwise Pearson correlation of many series over their common observations.

The coins are split into blocks of at most ``block_size`` by a hash of their id.  Every
series row is sent to each pair of blocks its block belongs to, and one task per block pair
computes all its coin pairs with dense matrix products over the days.  Work per task is
bounded by ``2 * block_size`` series times the number of days, the replication factor is the
number of blocks, and no shuffle ever carries one row per coin pair per day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.sources.tables import stored

PAIR_SCHEMA = "coin_a string, coin_b string, n_days bigint, correlation double"


def _pair_stats(min_obs: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["blk_lo"].iloc[0]), int(pdf["blk_hi"].iloc[0])
        wide = pdf.pivot_table(index="day", columns="coin", values="x", aggfunc="first")
        coins = np.array(wide.columns.astype(str))
        x = wide.to_numpy(dtype="float64")
        m = ~np.isnan(x)
        x = np.where(m, x, 0.0)
        mf = m.astype("float64")
        blocks = pdf.drop_duplicates("coin").set_index("coin")["blk"].reindex(coins).to_numpy()
        left = blocks == lo
        right = blocks == hi
        xa, ma, xb, mb = x[:, left], mf[:, left], x[:, right], mf[:, right]
        n = ma.T @ mb
        sx, sy = xa.T @ mb, ma.T @ xb
        sxx, syy = (xa * xa).T @ mb, ma.T @ (xb * xb)
        sxy = xa.T @ xb
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sy / n
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            corr = cov / np.sqrt(vx * vy)
        ca, cb = coins[left], coins[right]
        ia, ib = np.meshgrid(np.arange(len(ca)), np.arange(len(cb)), indexing="ij")
        a, b = ca[ia], cb[ib]
        tol = 1e-12
        ok = (n >= min_obs) & (vx > tol * np.maximum(sxx, 1e-300)) & (vy > tol * np.maximum(syy, 1e-300))
        # Within one block each pair appears twice (keep a < b); across blocks once, in
        # either order, so it is reported with the lesser id first.
        ok &= (a < b) if lo == hi else (a != b)
        first, second = np.where(a < b, a, b), np.where(a < b, b, a)
        return pd.DataFrame({
            "coin_a": first[ok], "coin_b": second[ok], "n_days": n[ok].astype("int64"),
            "correlation": np.clip(corr[ok], -1.0, 1.0),
        })

    return run


def pairwise_correlation(obs: DataFrame, key: str, index: str, value: str, min_obs: int = 20, block_size: int = 256) -> DataFrame:
    """Pearson correlation of ``value`` between every pair of ``key`` series (``key_a <
    key_b``) over the ``index`` values both have, for pairs with at least ``min_obs`` common
    observations and non-zero variance on both sides."""
    o = obs.select(F.col(key).alias("coin"), F.col(index).alias("day"), F.col(value).cast("double").alias("x")).filter(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    o = stored(o, "observations")
    n_keys = o.agg(F.count_distinct("coin")).first()[0] or 0
    n_blocks = max(1, math.ceil(n_keys / block_size))
    o = o.withColumn("blk", F.pmod(F.xxhash64("coin"), F.lit(n_blocks)).cast("int"))
    # Each row visits every block pair containing its block.
    partners = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    o = o.withColumn("other", F.explode(partners))
    o = o.withColumn("blk_lo", F.least("blk", "other")).withColumn("blk_hi", F.greatest("blk", "other")).drop("other")
    return o.groupBy("blk_lo", "blk_hi").applyInPandas(_pair_stats(min_obs), PAIR_SCHEMA)
