"""Forecast evaluation slices, stored reports and the baselines."""

from __future__ import annotations

import json

import pytest

from quotepanel.operators import evaluation as ev
from quotepanel.operators import models as m
from quotepanel.operators.reports import metrics_recheck, metrics_table, select_best_model


def scored(spark, pairs, version="v1"):
    rows = [(version, f"T{i % 3}", int(a), int(p), 0.1 * i) for i, (a, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, "model_version string, ticker string, target_up int, predicted_up int, "
                                       "volatility_20 double")


PAIRS = [(1, 1), (0, 1), (1, 1), (1, 0), (0, 0), (0, 0), (1, 0), (0, 0)]


def test_class_metrics_are_for_the_up_class(spark):
    r = ev.classification_metrics(scored(spark, PAIRS)).first()
    assert r.n == 8
    assert r.accuracy == pytest.approx(0.625)
    assert r.precision == pytest.approx(2 / 3)
    assert r.recall == pytest.approx(0.5)
    assert r.f1 == pytest.approx(4 / 7)


def test_zero_denominators_give_zero(spark):
    r = ev.classification_metrics(scored(spark, [(0, 0), (0, 0), (1, 0)])).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_confusion_matrix_rows_are_actual_class(spark):
    r = ev.confusion_matrix(scored(spark, PAIRS)).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (3, 1, 2, 2)
    assert r.confusion_matrix == [[3, 1], [2, 2]]


def test_error_breakdown_shares(spark):
    got = {r.error_type: (r.n, r.share) for r in ev.error_breakdown(ev.label_errors(scored(spark, PAIRS))).collect()}
    assert got == {"correct": (5, 0.625), "false_positive": (1, 0.125), "false_negative": (2, 0.25)}


def test_volatility_terciles_are_right_closed(spark):
    df = scored(spark, PAIRS + [(1, 1)])
    got = ev.volatility_buckets(df).orderBy("volatility_20").collect()
    labels = [r.volatility_bucket for r in got]
    # Nine values 0.0 .. 0.8: edges at 0.2667 and 0.5333.
    assert labels == ["low"] * 3 + ["medium"] * 3 + ["high"] * 3
    with pytest.raises(ValueError):
        ev.volatility_buckets(scored(spark, PAIRS).withColumn("volatility_20", ev.F.lit(1.0)))


def test_best_and_worst_lists(spark):
    per = spark.createDataFrame([("v1", f"T{i}", 100, i / 20) for i in range(12)],
                                "model_version string, ticker string, n_rows long, accuracy double")
    got = ev.best_worst_tickers(per, k=3).collect()
    best = [r.ticker for r in got if r.list == "best"]
    worst = [r.ticker for r in got if r.list == "worst"]
    assert best == ["T11", "T10", "T9"] and worst == ["T2", "T1", "T0"]


def runs(spark):
    results = [
        {"model": "majority", "accuracy": 0.5, "precision": 0.0, "recall": 0.0, "f1": 0.0,
         "confusion_matrix": [[5, 0], [5, 0]]},
        {"model": "logistic", "accuracy": 0.6, "precision": 0.6, "recall": 0.6, "f1": 0.6, "roc_auc": 0.55,
         "confusion_matrix": [[3, 2], [2, 3]]},
        {"model": "forest", "accuracy": 0.5, "precision": 0.5, "recall": 0.5, "f1": 0.5, "roc_auc": 0.55,
         "confusion_matrix": [[3, 2], [3, 2]]},
    ]
    doc = json.dumps({"run_id": 1, "results": results})
    return spark.read.json(spark.sparkContext.parallelize([doc]))


def test_forest_wins_a_tie_and_checks_find_bad_arithmetic(spark):
    df = runs(spark)
    assert select_best_model(df).first().chosen_model == "forest"
    table = {r.model: r for r in metrics_table(df).collect()}
    assert table["majority"].auc_for_comparison == 0.5
    checks = {r.model: r.consistent for r in metrics_recheck(df).collect()}
    assert checks == {"majority": True, "logistic": True, "forest": False}


def test_majority_tie_goes_to_zero_and_weights_balance(spark):
    train = spark.createDataFrame([(1,), (0,), (1,), (0,)], "target_up int")
    assert m.majority_label(train) == 0
    train = spark.createDataFrame([(1,), (1,), (1,), (0,)], "target_up int")
    w = {r.target_up: r.weight for r in m.class_weights(train).collect()}
    assert w == {0: 2.0, 1: pytest.approx(4 / 6)}
