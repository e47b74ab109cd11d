"""The model's feature table: capped returns, RSI, volatility and volume.

Order of work, with each ticker's rows in date order:

1. From raw closes: the daily return, today's direction, the next-day label,
   the corporate-action flag, RSI and relative volume.
2. Winsorise the return at its 0.5th and 99.5th percentiles.
3. Lagged returns and rolling volatility from the capped return.
4. Cap volatility and volume features above at their 99.5th percentile.
5. Drop rows with any NULL feature; keep rows whose label is NULL, such as
   each ticker's last row, which is the one a live forecast scores.

Caps are fitted on rows dated before the cutoff only, and every window looks
back, so rows from the cutoff on never change an earlier row's features.
Percentiles are exact and linear-interpolated, computed by ranges so no task
holds all values (see :mod:`quotepanel.functions.ranks`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.numeric import clip
from quotepanel.functions.ranks import exact_quantiles
from quotepanel.session import stored
from quotepanel.operators.indicators import daily_return_col, volume_name
from quotepanel.operators.rolling import panel_indicators
from quotepanel.schemas import (
    FEATURE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    VOLATILITY_WINDOWS,
    VOLUME_WINDOWS,
)

DEFAULT_CUTOFF = "2025-01-01"
LOWER_P = 0.005
UPPER_P = 0.995
VOLATILITY_COLUMNS = [f"volatility_{n}" for n in VOLATILITY_WINDOWS]
VOLUME_COLUMNS = [volume_name(n) for n in VOLUME_WINDOWS]
UPPER_CAPPED = [*VOLATILITY_COLUMNS, *VOLUME_COLUMNS]
CAPPED_COLUMNS = ["daily_return", *UPPER_CAPPED]


def as_date(cutoff: str | dt.date) -> dt.date:
    return cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)


def before(cutoff: str | dt.date, col: str = "published_date"):
    return F.col(col) < F.lit(as_date(cutoff))


def fit_caps(df: DataFrame, cutoff, columns: Sequence[str], lower_for: Sequence[str] = ()) -> DataFrame:
    """Exact caps of ``columns`` over rows before ``cutoff``.

    Returns ``feature, lower, upper, n_fit``; ``lower`` only for the columns
    in ``lower_for``.  A column with no values gets NULL caps and ``n_fit`` 0.
    """
    train = df.where(before(cutoff))
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.feature", "_kv.value")
    q = exact_quantiles(long, "value", [LOWER_P, UPPER_P], group_cols=["feature"], names=["_lo", "_hi"])
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _pos int")
    out = names.join(q, "feature", "left")
    return out.select(
        "feature",
        F.when(F.col("feature").isin(list(lower_for)), F.col("_lo")).cast("double").alias("lower"),
        F.col("_hi").cast("double").alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_fit"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def collect_caps(caps: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Fitted caps as ``{feature: (lower, upper)}``; a handful of numbers."""
    return {r["feature"]: (r["lower"], r["upper"]) for r in caps.collect()}


def lit_or_none(v):
    return None if v is None else F.lit(float(v))


def return_caps(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The caps of the daily return alone, which need no more than the closes."""
    returns = panel.select("published_date", daily_return_col().alias("daily_return")).where(before(cutoff))
    return fit_caps(stored(returns, "features/returns"), cutoff, ["daily_return"], lower_for=["daily_return"])


def feature_caps(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The winsorising caps the feature build applies, fitted before ``cutoff``."""
    ret_caps = return_caps(panel, cutoff)
    capped = panel_indicators(panel, collect_caps(ret_caps)["daily_return"])
    # Fitting reads its input twice; the windows over it are computed once.
    early = stored(capped.where(before(cutoff)).select("published_date", *UPPER_CAPPED), "features/early")
    return ret_caps.unionByName(fit_caps(early, cutoff, UPPER_CAPPED))


def apply_upper_caps(df: DataFrame, caps: dict) -> DataFrame:
    out = df
    for c in UPPER_CAPPED:
        out = out.withColumn(c, clip(F.col(c), None, lit_or_none(caps[c][1])))
    return out


def _complete_rows(windows: DataFrame, caps: dict) -> DataFrame:
    """``windows`` with the upper caps applied, without rows that lack a feature."""
    full = apply_upper_caps(windows, caps)
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return full.where(complete)


def features_and_caps(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, dict]:
    """The feature table of ``panel`` and the caps it was built with, fitted on rows before ``cutoff``.

    The fit needs every window, so their results are stored first; the table
    returned then only reads them, and may be read many times.
    """
    caps = collect_caps(return_caps(panel, cutoff))
    windows = stored(panel_indicators(panel, caps["daily_return"]).select(*FEATURE_TABLE_COLUMNS), "features/windows")
    caps |= collect_caps(fit_caps(windows, cutoff, UPPER_CAPPED))
    return _complete_rows(windows, caps), caps


def build_features(panel: DataFrame, cutoff=DEFAULT_CUTOFF, caps: dict | None = None) -> DataFrame:
    """The feature table of ``panel``.

    ``caps`` (``{feature: (lower, upper)}``) may be given to reuse caps fitted
    earlier; otherwise they are fitted here on rows before ``cutoff``.
    """
    if caps is None:
        return features_and_caps(panel, cutoff)[0]
    return _complete_rows(panel_indicators(panel, caps["daily_return"]).select(*FEATURE_TABLE_COLUMNS), caps)


def fit_caps_approx(df: DataFrame, cutoff, columns: Sequence[str], lower_for: Sequence[str] = (),
                    accuracy: int = 100000) -> DataFrame:
    """As :func:`fit_caps`, from a bounded-memory quantile sketch.

    ``percentile_approx`` returns values the caps were fitted on, with a rank
    error of at most ``n_fit / accuracy``; ``n_fit`` stays exact.  One grouped
    pass over all columns, each task keeping one small sketch per column.
    """
    train = df.where(before(cutoff))
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.feature", "_kv.value").where(F.col("value").isNotNull())
    q = long.groupBy("feature").agg(
        F.percentile_approx("value", [LOWER_P, UPPER_P], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _pos int")
    out = names.join(q, "feature", "left")
    return out.select(
        "feature",
        F.when(F.col("feature").isin(list(lower_for)), F.col("_q")[0]).cast("double").alias("lower"),
        F.col("_q")[1].cast("double").alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_fit"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def approx_feature_caps(panel: DataFrame, cutoff=DEFAULT_CUTOFF, accuracy: int = 100000) -> DataFrame:
    """:func:`feature_caps` with sketched percentiles, for very large training sets."""
    returns = panel.select("published_date", daily_return_col().alias("daily_return"))
    ret_caps = fit_caps_approx(returns, cutoff, ["daily_return"], ["daily_return"], accuracy)
    ret = collect_caps(ret_caps)["daily_return"]
    rest = fit_caps_approx(panel_indicators(panel, ret), cutoff, VOLATILITY_COLUMNS + VOLUME_COLUMNS, (), accuracy)
    return ret_caps.unionByName(rest)
