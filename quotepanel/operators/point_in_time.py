"""What was known when a forecast was made.

Prices are restated and some days land late, so features computed today can
differ from those a forecast was based on.  Here each forecast gets the
features of its own moment back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.operators.panel import dedup_keep_last
from quotepanel.operators.rolling import panel_indicators
from quotepanel.schemas import FEATURE_COLUMNS, KEY

#: Panel rows that the features of one row look back on, its own included.
HISTORY_ROWS = 21
#: Two values of a feature that differ by no more are the same.
TOLERANCE = 1e-9


def uncapped_features(panel: DataFrame) -> DataFrame:
    """The fourteen model features of every panel row as they are, without any cap."""
    return panel_indicators(panel).select(*KEY, *FEATURE_COLUMNS)


def day_versions(lines: DataFrame) -> DataFrame:
    """Each state that a ticker's day has had: its close and volume, and from when on they were known.

    A line replaces the day's row when it has the largest ``line_id`` so far.
    Repeated fetches that change nothing leave no trace, so a ticker has
    little more than a row for each trading day, however often it is fetched.
    """
    fetched = lines.groupBy(*KEY, "landed_at").agg(F.max(F.struct("line_id", "close", "volume")).alias("_line"))
    so_far = Window.partitionBy(*KEY).orderBy("landed_at")
    latest = fetched.select(*KEY, "landed_at", F.max("_line").over(so_far).alias("_line"))
    row = F.struct("_line.close", "_line.volume")
    first = F.row_number().over(so_far) == 1
    return (latest.withColumn("_new", first | ~row.eqNullSafe(F.lag(row).over(so_far))).where("_new")
            .select(*KEY, "landed_at", "_line.close", "_line.volume"))


def known_rows(days: np.ndarray, landed: np.ndarray, day: np.datetime64, moment: np.datetime64) -> np.ndarray:
    """Positions of the last ``HISTORY_ROWS`` panel rows up to ``day``, as they were at ``moment``.

    ``days`` and ``landed`` describe the versions of one ticker's days, in
    order of day and landing.
    """
    end = int(np.searchsorted(days, day, side="right"))
    reach = 2 * HISTORY_ROWS
    while True:  # looks further back only where many days were restated or still unknown
        start = max(0, end - reach)
        seen = start + np.flatnonzero(landed[start:end] <= moment)
        last = seen[np.append(days[seen[1:]] != days[seen[:-1]], True)[:seen.size]]
        if last.size > HISTORY_ROWS or start == 0:  # the first day's earlier versions may lie before the start
            return last[-HISTORY_ROWS:]
        reach *= 2


def point_in_time_features(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Each logged forecast with the features it could have seen when it was emitted.

    ``lines`` are the valid landed lines.  ``known_date`` is the ticker's last
    day known by then, on or before ``as_of_date``; the features are that
    day's, without caps.  ``revised`` tells whether one of them is different
    in today's panel.  Where nothing was known all of them are NULL.
    """
    asked = log.select("forecast_id", "ticker", "as_of_date", F.col("emitted_at").cast("timestamp_ntz").alias("emitted_at"))

    def histories(key: tuple, forecasts: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
        versions = versions.sort_values(["published_date", "landed_at"], ignore_index=True)
        days = pd.to_datetime(versions["published_date"]).to_numpy("datetime64[D]")
        landed = versions["landed_at"].to_numpy("datetime64[us]")
        found = [known_rows(days, landed, day, moment) for day, moment in zip(
            pd.to_datetime(forecasts["as_of_date"]).to_numpy("datetime64[D]"),
            forecasts["emitted_at"].to_numpy("datetime64[us]"), strict=True)]
        rows = versions.iloc[np.concatenate([np.empty(0, int), *found])][["published_date", "close", "volume"]]
        return rows.assign(forecast_id=np.repeat(forecasts["forecast_id"].to_numpy(), [f.size for f in found]))

    known = asked.groupBy("ticker").cogroup(day_versions(lines).groupBy("ticker")).applyInPandas(
        histories, "published_date date, close double, volume double, forecast_id long")
    # Every forecast's history is a small panel of its own, so the indicators work on it as on any other.
    then = uncapped_features(known.withColumnRenamed("forecast_id", "ticker"))
    newest = Window.partitionBy("ticker").orderBy(F.desc("published_date"))
    then = (then.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1")
            .select(F.col("ticker").alias("forecast_id"), F.col("published_date").alias("known_date"), *FEATURE_COLUMNS))
    now = uncapped_features(dedup_keep_last(lines, columns=("close", "volume"))).select(
        "ticker", F.col("published_date").alias("known_date"), F.struct(*FEATURE_COLUMNS).alias("_now"))

    revised = F.lit(False)
    for c in FEATURE_COLUMNS:
        today = F.col(f"_now.{c}")
        revised = revised | F.coalesce(F.abs(F.col(c) - today) > TOLERANCE, F.col(c).isNull() != today.isNull())
    return (asked.join(then, "forecast_id", "left").join(now, ["ticker", "known_date"], "left")
            .select("forecast_id", "ticker", "as_of_date", "known_date", *FEATURE_COLUMNS,
                    F.when(F.col("known_date").isNotNull(), revised).alias("revised")))
