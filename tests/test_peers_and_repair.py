"""Repaired closes, similar companies and resampled intervals against values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from helpers import daily_closes, line, lines_df
from quotepanel.operators.panel import panel_from_lines
from quotepanel.operators.repair import repair_closes
from quotepanel.operators.resampling import accuracy_intervals
from quotepanel.sources.landing import tag_lines, valid_lines

OUTCOMES = "model_version string, as_of_date date, predicted_up int, predicted_proba double, target_up int"


def repaired(spark, rows):
    lines = lines_df(spark, rows)
    found = repair_closes(panel_from_lines(lines), valid_lines(tag_lines(lines))).collect()
    return {(r.ticker, r.published_date.day): (r.close, r.volume, r.repair) for r in found}


def test_impossible_closes_are_replaced(spark):
    # Made-up closes: a slipped decimal point, a zero, a missing close and a price that really fell.
    rows = daily_closes("AAA", "2024-01-01", [100, 101, 1000, 99, 0, None, 100, 21, 19.9], volumes=[7] * 9)
    rows += [line(-3, "AAA", "2024-01-03", 102, volume=1), line(-2, "AAA", "2024-01-03", 103, volume=2),
             line(-1, "AAA", "2024-01-03", 1030, volume=3), line(-1, "AAA", "2024-01-05", 600, volume=4)]
    got = repaired(spark, rows)
    assert got["AAA", 3] == (103, 2, "replaced")  # of the plausible lines the last
    assert got["AAA", 5] == (None, 7, "missing") and got["AAA", 6] == (None, 7, "missing")
    assert got["AAA", 8] == (21, 7, "kept") and got["AAA", 1] == (100, 7, "kept")
    assert got["AAA", 9] == (19.9, 7, "kept")  # its level is 99, a fifth of which is 19.8


def test_single_days_have_no_level(spark):
    got = repaired(spark, [line(1, "AAA", "2024-01-01", 5), line(2, "BBB", "2024-01-01", -5), line(3, "BBB", "2024-01-01", 0),
                           line(4, "CCC", None, 5)])
    assert got == {("AAA", 1): (5, 100, "kept"), ("BBB", 1): (None, 100, "missing")}
    assert repaired(spark, []) == {}


def test_intervals_match_brute_force(spark):
    rng, rows = np.random.default_rng(4), []
    for day in range(40):  # the companies of a day mostly share their direction
        trend = rng.random()
        for _ in range(rng.integers(3, 9)):
            up = int(rng.random() < trend)
            p = float(np.round(np.clip(0.5 + 0.1 * (up - 0.5) + rng.normal(0, 0.1), 0, 1), 2))
            rows.append(("m", dt.date(2024, 1, 1) + dt.timedelta(days=day), int(p > 0.5), p, up))
    rows += [("one", dt.date(2024, 1, 1), 1, None, 1), ("one", dt.date(2024, 1, 1), 0, math.nan, 1)]
    matched = spark.createDataFrame(rows, OUTCOMES)
    got = {(r.model_version, r.metric): r for r in accuracy_intervals(matched).collect()}
    assert sorted(accuracy_intervals(matched.repartition(5)).collect()) == sorted(got.values())  # repeatable

    table = np.array([(r[1].toordinal(), r[2], r[3], r[4]) for r in rows[:-2]])
    days = [table[table[:, 0] == day] for day in np.unique(table[:, 0])]

    def measures(t):
        right, up = (t[:, 1] == t[:, 3]).mean(), t[:, 3] == 1
        gaps = t[up, 2][:, None] - t[~up, 2]
        return right, right - (~up).mean(), ((gaps > 0) + (gaps == 0) / 2).mean()

    draws = np.array([measures(np.concatenate([days[i] for i in rng.integers(0, 40, 40)])) for _ in range(3000)])
    for k, metric in enumerate(("accuracy", "edge", "roc_auc")):
        r, (low, high) = got["m", metric], np.percentile(draws[:, k], [2.5, 97.5])
        assert r.estimate == pytest.approx(measures(table)[k], abs=1e-9) and r.n_days == 40
        assert abs(r.low - low) < 0.15 * (high - low) and abs(r.high - high) < 0.15 * (high - low)
    only = got["one", "accuracy"]
    assert (only.estimate, only.low, only.high, only.n_days) == (0.5, 0.5, 0.5, 1)
    assert got["one", "roc_auc"][3:] == (None, None, None)
    assert accuracy_intervals(matched.limit(0)).count() == 0
