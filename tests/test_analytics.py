"""Analytics without reference SQL: checked against brute force or stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from coinlake.plans import analytics, jobs
from coinlake.plans import reference_sql as R
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def test_ewma_matches_sequential_recursion(spark):
    root = data_dir("sf0.01")
    hourly = jobs.Lake(spark, root).silver("hourly_timeseries").toPandas()
    got = jobs.ewma_volatility(spark, root).toPandas().set_index(["coin_id", "hour_timestamp"]).sort_index()
    for coin, g in hourly.sort_values("hour_timestamp").groupby("coin_id"):
        p = g["price_usd"].to_numpy()
        v = None
        for i in range(len(p)):
            row = got.loc[(coin, g["hour_timestamp"].iloc[i])]
            if i == 0:
                assert pd.isna(row["log_return"]) and pd.isna(row["ewma_vol_annualised"])
                continue
            r = math.log(p[i] / p[i - 1])
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            assert math.isclose(row["log_return"], r, rel_tol=1e-9, abs_tol=1e-15)
            assert math.isclose(row["ewma_vol_annualised"], math.sqrt(v * 24 * 365), rel_tol=1e-9)


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    hourly = jobs.Lake(spark, root).silver("hourly_timeseries").toPandas()
    got = jobs.approx_price_quantiles(spark, root).toPandas()
    for _, r in got.iterrows():
        prices = np.sort(hourly.loc[hourly.coin_id == r.coin_id, "price_usd"].to_numpy())
        n = len(prices)
        assert r.n == n and r.p05 <= r.p50 <= r.p95
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = np.nonzero(prices == v)[0] + 1
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_coins_within_five_percent(spark):
    root = data_dir("sf0.1")
    exact = duck(root).execute(
        f"SELECT CAST(hour_timestamp AS DATE) AS day, count(*) AS n, count(DISTINCT coin_id) AS d "
        f"FROM ({R.PARSE_MARKET_CHART}) WHERE coin_id IS NOT NULL AND hour_timestamp IS NOT NULL GROUP BY 1").df()
    got = jobs.approx_distinct_coins_daily(spark, root).toPandas()
    exact["day"] = pd.to_datetime(exact["day"]).dt.date
    got["day"] = pd.to_datetime(got["day"]).dt.date
    m = exact.merge(got, on="day")
    assert len(m) == len(exact) == len(got)
    assert (m.n == m.n_points).all()
    assert ((m.approx_coins - m.d).abs() <= 0.05 * m.d).all()


def test_heavy_hitters_bounds(spark):
    root = data_dir("sf0.1")
    rows = duck(root).execute(f"SELECT coin_id FROM ({R.PARSE_TRENDING}) WHERE coin_id IS NOT NULL").df()
    share = rows.coin_id.value_counts() / len(rows)
    got = jobs.approx_trending_heavy_hitters(spark, root).toPandas().set_index("coin_id")["est_share"]
    assert set(share[share >= 0.01].index) <= set(got.index)
    assert not (set(got.index) & set(share[share < 0.009].index))
    assert all(abs(got[c] - share[c]) <= 0.001 for c in got.index)


def test_correlation_blocks_match_reference(spark, monkeypatch):
    """Small blocks force many block pairs; results still equal the all-pairs SQL."""
    from coinlake.operators import correlation

    root = data_dir("sf0.1")
    original = correlation.pairwise_correlation
    monkeypatch.setattr(correlation, "pairwise_correlation",
                        lambda *a, **k: original(*a, **{**k, "block_size": 4}))
    got = jobs.coin_return_correlation(spark, root)
    assert_same_rows(got, duck(root).execute(R.COIN_RETURN_CORRELATION).df(), rel=1e-6)


def test_clusters_are_components(spark):
    root = data_dir("sf0.1")
    pairs = jobs.coin_return_correlation(spark, root).toPandas()
    clusters = analytics.correlation_clusters(spark.createDataFrame(pairs), 0.8).toPandas().set_index("coin_id")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, c in zip(pairs.coin_a, pairs.coin_b, pairs.correlation):
        find(a), find(b)
        if c >= 0.8:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    assert len(clusters) == len(parent)
    for root_id, nodes in members.items():
        for n in nodes:
            assert clusters.loc[n, "cluster_id"] == min(nodes)
            assert clusters.loc[n, "cluster_size"] == len(nodes)


def test_connected_components_long_chain(spark):
    from coinlake.operators.graph import connected_components

    ids = [f"n{i:03d}" for i in range(40)]
    nodes = spark.createDataFrame([(i,) for i in ids + ["lonely"]], "node string")
    edges = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(39)], "src string, dst string")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(comp[i] == "n000" for i in ids) and comp["lonely"] == "lonely"


def test_models_produce_probabilities(spark):
    root = data_dir("sf0.01")
    out = jobs.next_day_direction_model(spark, root).toPandas()
    assert len(out) > 0 and out.probability.between(0, 1).all() and set(out.split) == {"train", "test"}
    regimes = jobs.coin_regime_clusters(spark, root).toPandas()
    assert regimes.regime.notna().all() and regimes.coin_id.is_unique
