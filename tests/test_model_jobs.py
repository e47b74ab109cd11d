"""Training and scoring jobs over small landed tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from helpers import daily_closes, lines_df
from quotepanel.plans import model_jobs


@pytest.fixture()
def small_forest(monkeypatch):
    monkeypatch.setattr(model_jobs, "FOREST", dict(n_trees=10, max_depth=4, min_leaf=5, seed=42))


def land(spark, folder, days, mode="overwrite", first_id=0, noise=1.0, skip=0):
    """Prices whose direction mostly repeats (``noise`` 0) or is random (1)."""
    rng, rows = np.random.default_rng(5), []
    for k, ticker in enumerate(("AAA", "BBB", "CCC", "DDD")):
        moves, up = [], 1
        for _ in range(days):
            up = rng.choice([-1, 1]) if rng.random() < noise else -up
            moves.append(1 + 0.01 * up * rng.uniform(0.5, 1.5))
        closes = list(np.round(1000 * np.cumprod(moves), 2))
        rows += daily_closes(ticker, "2024-05-16", closes, first_id=first_id + 10_000 * k)[skip:]
    lines_df(spark, rows).write.mode(mode).parquet(f"{folder}/price_lines.parquet")
    spark.createDataFrame([(t, 800) for t in ("AAA", "BBB", "CCC", "DDD")], "ticker string, n_rows long").write.mode(
        "overwrite").parquet(f"{folder}/ticker_summary.parquet")


def test_signal_is_found_and_new_days_are_scored(spark, scratch_dir, small_forest):
    land(spark, scratch_dir, 320, noise=0.1)
    report = {r.model: r for r in model_jobs.train_and_compare(spark, scratch_dir).collect()}
    assert sum(r.chosen for r in report.values()) == 1
    assert report["logistic"].roc_auc > 0.8 and report["forest"].roc_auc > 0.8
    assert report["majority"].roc_auc is None and report["momentum"].roc_auc is None
    run = model_jobs.published_run(spark, scratch_dir)
    before = {r.ticker: r.published_date for r in model_jobs.latest_prediction(spark, scratch_dir).collect()}
    scored = model_jobs.scored_holdout(spark, scratch_dir).count()
    land(spark, scratch_dir, 321, mode="append", noise=0.1, skip=320, first_id=1000)
    after = {r.ticker: r.published_date for r in model_jobs.latest_prediction(spark, scratch_dir).collect()}
    assert all((after[t] - before[t]).days == 1 for t in before) and len(before) == 4
    assert model_jobs.scored_holdout(spark, scratch_dir).count() == scored + 4
    assert model_jobs.published_run(spark, scratch_dir) == run  # scoring doesn't train again


@pytest.mark.parametrize(("job", "rows"), [("latest_prediction", 4), ("rescore_saved_model", 4 * 29)])
def test_first_prediction_builds_the_features_once(spark, scratch_dir, small_forest, monkeypatch, job, rows):
    land(spark, scratch_dir, 260, noise=0.1)
    built, build = [], model_jobs.features
    monkeypatch.setattr(model_jobs, "features", lambda *args: built.append(args) or build(*args))
    assert getattr(model_jobs, job)(spark, scratch_dir).count() == rows
    assert len(built) == 1 and model_jobs.published_run(spark, scratch_dir)


def test_noise_is_not_predicted(spark, scratch_dir, small_forest):
    land(spark, scratch_dir, 320, noise=1.0)
    report = {r.model: r for r in model_jobs.train_and_compare(spark, scratch_dir).collect()}
    assert abs(report["logistic"].roc_auc - 0.5) < 0.12 and abs(report["forest"].roc_auc - 0.5) < 0.12


def test_logistic_coefficients_are_optimal(spark, scratch_dir):
    land(spark, scratch_dir, 260, noise=0.5)
    got = [r.coefficient for r in model_jobs.fit_logistic(spark, scratch_dir).collect()]
    _, train, _ = model_jobs.split(spark, scratch_dir)
    rows = train.toPandas()
    x = rows[model_jobs.FEATURE_COLUMNS].to_numpy(float)
    spread = x.std(axis=0)
    x = np.column_stack([(x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), np.ones(len(x))])
    y = rows["target_up"].to_numpy(float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    ridge, at = np.diag([1.0] * (x.shape[1] - 1) + [0.0]), np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on half the squared coefficients plus the weighted loss
        p = 1 / (1 + np.exp(-x @ at))
        at -= np.linalg.solve(x.T @ (x * (w * p * (1 - p))[:, None]) + ridge, x.T @ (w * (p - y)) + ridge @ at)
    assert np.allclose(got, at, atol=1e-5)


def test_every_year_is_measured_on_models_of_earlier_days(spark, scratch_dir, small_forest):
    land(spark, scratch_dir, 320, noise=0.1)  # 2024-05-16 to 2025-03-31
    got = {(r.test_year, r.model): r for r in model_jobs.walk_forward_comparison(spark, scratch_dir, (2024, 2025, 2026)).collect()}
    assert {year for year, _ in got} == {2025} and len(got) == 4  # nothing to learn from before 2024, no rows in 2026
    want = {r.model: r for r in model_jobs.train_and_compare(spark, scratch_dir).collect()}
    for (_, model), r in got.items():
        assert (r.accuracy, r.f1, r.roc_auc) == (want[model].accuracy, want[model].f1, want[model].roc_auc)
        assert r.n_test == 4 * 89 and r.n_train == 4 * (230 - 20)  # a ticker's last day has no label, its first 20 no features


def test_horizons_look_ahead_and_back_alike(spark, scratch_dir, small_forest):
    land(spark, scratch_dir, 320, noise=0.5)
    got = {(r.horizon, r.model): r for r in model_jobs.horizon_comparison(spark, scratch_dir, (1, 5)).collect()}
    base = {r.model: r for r in model_jobs.baseline_metrics(spark, scratch_dir).collect()}
    assert len(got) == 8 and all(got[1, model].accuracy == r.accuracy for model, r in base.items())
    closes = spark.read.parquet(f"{scratch_dir}/price_lines.parquet").toPandas().sort_values(["file_path", "published_date"])
    by_file = closes.groupby("file_path").close
    ahead, back = by_file.shift(-5), by_file.shift(5)
    test = (closes.published_date >= "2025-01-01") & ahead.notna()
    up, rose = (ahead > closes.close)[test], (closes.close > back)[test]
    five = got[5, "momentum"]
    assert (five.n_test, five.n_up) == (test.sum(), up.sum()) and five.accuracy == pytest.approx((up == rose).mean())
