"""Confidence intervals of forecast quality, resampled by trading day.

Companies rise and fall together, so the forecasts of one day are not
independent and resampling single forecasts would give intervals that are far
too narrow.  Whole days are drawn instead.  Each day is first reduced to
counts, so the resampling itself works on a table bounded by the calendar,
however many forecasts there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.ranks import roc_auc, running_totals
from quotepanel.session import materialize

RESAMPLES = 1000
#: Parts of equal size that probabilities are cut into for the resampled ROC areas; the estimate itself is exact.
SCORE_PARTS = 200
COUNTS = ["n", "right", "not_up", "up_scored", "not_up_scored"]


def resampled_metrics(days: np.ndarray, parts: np.ndarray, counts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Accuracy, edge and ROC area (columns) of each resample (row of ``draws``: how often each day counts).

    ``counts`` has a row of ``COUNTS`` for each pair of ``days`` and ``parts``.
    An undefined value is NaN.
    """
    by_day = np.zeros((draws.shape[1], 3))
    np.add.at(by_day, days, counts[:, :3])
    up, down = np.zeros((2, draws.shape[1], parts.max() + 1))
    np.add.at(up, (days, parts), counts[:, 3])
    np.add.at(down, (days, parts), counts[:, 4])
    n, right, not_up = (draws @ by_day).T
    up, down = draws @ up, draws @ down
    wins = (up * (np.cumsum(down, axis=1) - down / 2)).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.stack([right / n, (right - not_up) / n, wins / (up.sum(axis=1) * down.sum(axis=1))], axis=1)


def accuracy_intervals(matched: DataFrame, group_cols: Sequence[str] = ("model_version",), level: float = 0.95,
                       resamples: int = RESAMPLES) -> DataFrame:
    """``accuracy``, ``edge`` and ``roc_auc`` of each group with the interval they may lie in by chance.

    ``edge`` is the accuracy above always predicting "not up".  ``roc_auc``
    leaves out forecasts without a probability.  The draws follow from the
    group's name and its number of days alone, so a repeated run gives the
    same intervals.  A metric that is undefined has NULL throughout.
    """
    g = list(group_cols)
    p = F.col("predicted_proba")
    up = F.col("target_up") == 1
    scored = p.isNotNull() & ~F.isnan(p)
    by_score = materialize(matched.groupBy(*g, "as_of_date", F.when(scored, p).alias("_score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_up") == F.col("target_up")).alias("right"),
        F.count_if(~up).alias("not_up"), F.count_if(scored & up).alias("up_scored"),
        F.count_if(scored & ~up).alias("not_up_scored")))
    scores = by_score.where("_score IS NOT NULL").groupBy(*g, "_score").agg(F.sum("n").alias("_n"))
    ranked = running_totals(scores, g, "_score", ["_n"])
    sizes = scores.groupBy(*g).agg(F.sum("_n").alias("_all"))
    part = F.floor(F.col("_n_before") * SCORE_PARTS / F.col("_all")).cast("int")
    parts = ranked.join(sizes, g).select(*g, "_score", part.alias("part"))
    daily = by_score.join(parts, [*g, "_score"], "left").groupBy(
        *g, "as_of_date", F.coalesce("part", F.lit(0)).alias("part")).agg(*[F.sum(c).alias(c) for c in COUNTS])

    tails = [50 * (1 - level), 50 * (1 + level)]
    metrics = ["accuracy", "edge", "roc_auc"]

    def intervals(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        days, dates = pd.factorize(rows["as_of_date"], sort=True)
        each = (days, rows["part"].to_numpy(), rows[COUNTS].to_numpy(float))
        draws = np.random.default_rng(zlib.crc32(repr(key).encode())).multinomial(
            len(dates), np.full(len(dates), 1 / len(dates)), size=resamples).astype(float)
        whole = resampled_metrics(*each, np.ones((1, len(dates))))[0]
        found = resampled_metrics(*each, draws)
        out = []
        for metric, estimate, values in zip(metrics, whole, found.T, strict=True):
            values = values[~np.isnan(values)]
            low, high = np.percentile(values, tails) if values.size and not np.isnan(estimate) else (None, None)
            out.append((*key, metric, len(dates), None if np.isnan(estimate) else estimate, low, high))
        return pd.DataFrame(out, columns=[*g, "metric", "n_days", "_parted", "low", "high"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in matched.select(*g).schema)
    found = daily.groupBy(*g).applyInPandas(
        intervals, f"{names}, metric string, n_days long, _parted double, low double, high double")
    exact = roc_auc(matched.where(scored), "target_up", "predicted_proba", g).select(*g, F.col("roc_auc").alias("_exact"))
    # Parts treat close probabilities as equal, which shifts the area a little: the interval moves with the exact one.
    shift = F.when(F.col("metric") == "roc_auc", F.col("_exact") - F.col("_parted")).otherwise(0.0)
    return found.join(exact, g, "left").select(
        *g, "metric", "n_days", (F.col("_parted") + shift).alias("estimate"), (F.col("low") + shift).alias("low"),
        (F.col("high") + shift).alias("high"))
