"""Model pipelines: scaling inside the pipeline, stored models score the same."""

from __future__ import annotations

import os

import numpy as np

from helpers import daily_closes, lines_df
from quotepanel.operators import models as m
from quotepanel.operators.features import build_features
from quotepanel.operators.panel import panel_from_lines
from quotepanel.schemas import FEATURE_COLUMNS


def feature_rows(spark):
    rng = np.random.default_rng(11)
    rows = []
    for k, t in enumerate(("AAA", "BBB", "CCC")):
        closes = list(np.round(100 * np.cumprod(1 + rng.normal(0, 0.02, 120)), 2))
        rows += daily_closes(t, "2024-09-01", closes, first_id=1000 * k)
    return build_features(panel_from_lines(lines_df(spark, rows), qualify=False), "2024-12-01")


def test_scaling_uses_training_mean_and_population_deviation(spark):
    feats = feature_rows(spark)
    train = m.train_rows(feats, "2024-12-01")
    scaled = m.standardize(train, m.fit_scaling(train)).toPandas()
    assert np.allclose(scaled[FEATURE_COLUMNS].mean(), 0, atol=1e-9)
    assert np.allclose(scaled[FEATURE_COLUMNS].std(ddof=0), 1, atol=1e-9)


def test_stored_models_reproduce_scores(spark, scratch_dir):
    feats = feature_rows(spark)
    train, test = m.train_rows(feats, "2024-12-01"), m.test_rows(feats, "2024-12-01")
    fitted = m.fit_models(train, n_trees=5, max_depth=3, min_leaf=5)
    for name, model in (("logistic", fitted.logistic), ("forest", fitted.forest)):
        path = os.path.join(scratch_dir, name)
        m.save_model(model, path)
        before = {(r.ticker, r.published_date): r.predicted_proba for r in m.score(model, test).collect()}
        after = {(r.ticker, r.published_date): r.predicted_proba for r in m.score(m.load_model(path), test).collect()}
        assert before == after and len(before) == test.count()
    importances = m.feature_importances(fitted.forest)
    assert len(importances) == len(FEATURE_COLUMNS) and abs(sum(v for _, v in importances) - 1) < 1e-9


def test_latest_prediction_is_one_row_per_ticker(spark):
    feats = feature_rows(spark)
    fitted = m.fit_models(m.train_rows(feats, "2024-12-01"), n_trees=3, max_depth=2, min_leaf=5, fit_logistic=False)
    got = m.latest_prediction(fitted.forest, feats).collect()
    assert sorted(r.ticker for r in got) == ["AAA", "BBB", "CCC"]
    assert all(r.confidence == max(r.predicted_proba, 1 - r.predicted_proba) for r in got)
