"""Exact quantiles, ROC areas and histograms against numpy brute force."""

from __future__ import annotations

import numpy as np

from quotepanel.functions.histogram import equal_width_histogram
from quotepanel.functions.ranks import exact_quantiles, roc_auc


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 20, 301)] + [("b", float(v)) for v in rng.normal(size=50)]
    rows += [("a", None), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.005, 0.25, 0.5, 0.995, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], n_ranges=4).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(vals)
        for i, p in enumerate(probs):
            assert abs(got[g][f"q{i}"] - np.quantile(vals, p)) < 1e-12


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_counts_ties_half(spark):
    rng = np.random.default_rng(5)
    labels = list(rng.integers(0, 2, 400))
    scores = list(np.round(rng.random(400), 2))
    rows = [("m", int(y), float(s)) for y, s in zip(labels, scores)] + [("m", None, 0.5), ("one", 1, 0.3)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r.g: r for r in roc_auc(df, "y", "s", ["g"], n_ranges=3).collect()}
    assert abs(got["m"].roc_auc - brute_auc(labels, scores)) < 1e-12
    assert got["one"].roc_auc is None
    assert abs(roc_auc(df.where("g = 'm'"), "y", "s").first().roc_auc - brute_auc(labels, scores)) < 1e-12


def test_histogram_bins_hold_every_value(spark):
    vals = [0.0, 0.1, 0.5, 0.99, 1.0, 1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = equal_width_histogram(df, "v", 4).orderBy("bin").collect()
    assert [r.n for r in got] == [2, 0, 1, 3]
    assert got[0].bin_start == 0.0 and got[-1].bin_end == 1.0
    flat = equal_width_histogram(spark.createDataFrame([(2.0,)], "v double"), "v", 2).orderBy("bin").collect()
    assert [r.n for r in flat] == [0, 1] and flat[0].bin_start == 1.5


def test_values_of_a_group_do_not_meet_in_one_task(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1000).selectExpr("concat('g', id % 2) as g", "cast(id as double) as v")
        got = equal_width_histogram(df, "v", 4, ["g"])
        plan = got._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan
        assert [r.n for r in got.orderBy("g", "bin").collect()] == [125] * 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
