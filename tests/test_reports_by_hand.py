"""Reports checked against values worked out by hand, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import daily_closes, lines_df
from quotepanel.operators import evaluation as ev
from quotepanel.operators.drift import feature_drift
from quotepanel.operators.explore import panel_gaps
from quotepanel.operators.features import build_features, collect_caps, feature_caps
from quotepanel.operators.forecasts import backtest
from quotepanel.operators.indicators import adjusted_panel
from quotepanel.operators.panel import panel_from_lines
from quotepanel.schemas import FEATURE_COLUMNS


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def test_prices_run_through_a_bonus_issue(spark):
    closes = {"A": [100.0, 110.0, 55.0, 66.0], "B": [10.0, 0.0, 5.0, None]}
    rows = [(t, day(i), c, c, c, c, 7) for t, values in closes.items() for i, c in enumerate(values)]
    panel = spark.createDataFrame(rows, "ticker string, published_date date, open double, high double, low double, "
                                        "close double, volume long")
    got = adjusted_panel(panel).orderBy("ticker", "published_date").collect()
    assert [r.adjustment_factor for r in got] == [0.5, 0.5, 1, 1, 1, 1, 1, 1]
    assert [r.close for r in got] == [50, 55, 55, 66, 10, 0, 5, None]
    assert {r.volume for r in got} == {7}


def test_gaps_are_days_on_which_others_traded(spark):
    present = {"A": [0, 1, 2, 5, 6, 7], "B": [1, 6, 7], "C": [5]}  # no one has rows on days 3 and 4
    panel = spark.createDataFrame([(t, day(d)) for t, days in present.items() for d in days],
                                  "ticker string, published_date date")
    assert [tuple(r) for r in panel_gaps(panel).collect()] == [("B", day(2), day(5), 2)]


def test_backtest_compounds_daily_means(spark):
    rows = [("v", day(0), 1, 0.2), ("v", day(0), 0, 0.0), ("v", day(0), 1, 0.9), ("v", day(1), 0, -0.1),
            ("v", day(1), 1, None), ("w", day(1), 1, 0.05)]
    matched = spark.createDataFrame(rows, "model_version string, as_of_date date, predicted_up int, next_return double")
    got = backtest(matched).orderBy("model_version", "as_of_date").collect()
    assert [(r.n_rows, r.n_held) for r in got] == [(2, 1), (1, 0), (1, 1)]
    assert [r.market_growth for r in got] == pytest.approx([1.1, 0.99, 1.05])
    assert [r.strategy_growth for r in got] == pytest.approx([1.2, 1.2, 1.05])


def test_equal_probabilities_share_a_decile(spark):
    rows = [("v", 0.1, 0), ("v", 0.2, 1), ("v", 0.2, 0), ("v", 0.4, 1), ("v", None, 1), ("v", float("nan"), 1)]
    got = ev.calibration(spark.createDataFrame(rows, "model_version string, predicted_proba double, target_up int"))
    got = got.orderBy("decile").collect()
    assert [(r.decile, r.n_rows, r.up_share) for r in got] == [(1, 1, 0.0), (3, 2, 0.5), (8, 1, 1.0)]


def test_skill_is_measured_against_the_version(spark):
    rows = [("v", "A", 100, 0.6), ("v", "B", 100, 0.4), ("sure", "A", 100, 1.0)]
    per = spark.createDataFrame(rows, "model_version string, ticker string, n_rows long, accuracy double")
    got = {(r.model_version, r.ticker): r for r in ev.skill_test(per).collect()}
    a = got["v", "A"]
    assert (a.expected_accuracy, a.z_score) == pytest.approx((0.5, 2.0))
    assert (a.p_value, a.adjusted_p_value) == pytest.approx((0.0455003, 0.0910005), abs=1e-7)
    sure = got["sure", "A"]
    assert (sure.expected_accuracy, sure.z_score, sure.p_value, sure.adjusted_p_value) == (1.0, None, None, None)


def test_drift_matches_pandas(spark):
    closes = [100 + (i * i) % 17 + i % 5 for i in range(90)]
    lines = lines_df(spark, daily_closes("A", "2024-11-15", closes))
    panel = panel_from_lines(lines, qualify=False).checkpoint()
    caps = collect_caps(feature_caps(panel))
    table = build_features(panel, caps=caps).checkpoint()
    got = {(r.feature, r.month): r for r in feature_drift(table, caps).collect()}
    rows = table.toPandas()
    train = rows[rows.published_date < dt.date(2025, 1, 1)]
    january = rows[[d.year == 2025 and d.month == 1 for d in rows.published_date]]
    assert len(got) == 2 * len(FEATURE_COLUMNS)
    for feature in FEATURE_COLUMNS:
        r = got[feature, dt.date(2025, 1, 1)]
        assert r.n_rows == len(january) == 31
        assert r.p95 == pytest.approx(january[feature].quantile(0.95))
        assert r.p05_shift == pytest.approx(january[feature].quantile(0.05) - train[feature].quantile(0.05))
        limits = caps.get("daily_return" if feature.startswith("return") else feature)
        assert r.capped_share == (limits and pytest.approx(january[feature].isin(limits).mean()))
