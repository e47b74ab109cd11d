"""Logged direction forecasts matched with realised next-day outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.operators.evaluation import error_type_col
from quotepanel.functions.numeric import ratio
from quotepanel.operators.indicators import daily_return_col, following, next_day_target_col, volatility_col

FORECAST_KEY = ["ticker", "as_of_date", "model_version"]


def latest_emissions(log: DataFrame) -> DataFrame:
    """One forecast per ticker, day and model: the latest ``emitted_at``.

    Ties go to the larger ``forecast_id``.  A forecast whose surviving
    emission has no prediction (a failed run) is dropped.  Picked with a
    grouped ``max`` of a struct, combined map-side.
    """
    last = F.max(F.struct("emitted_at", "forecast_id", "predicted_up", "predicted_proba")).alias("_f")
    kept = log.groupBy(*FORECAST_KEY).agg(last)
    return kept.select(
        *FORECAST_KEY,
        F.col("_f.forecast_id").alias("forecast_id"),
        F.col("_f.predicted_up").cast("int").alias("predicted_up"),
        F.col("_f.predicted_proba").alias("predicted_proba"),
    ).where(F.col("predicted_up").isNotNull())


def outcomes(panel: DataFrame, next_return: bool = False) -> DataFrame:
    """Per panel row: the next-day label, the uncapped 20-row volatility and, if asked for, the next row's return."""
    df = panel.select("ticker", "published_date", "close", daily_return_col().alias("_r"),
                      next_day_target_col().alias("target_up"),
                      *([(ratio(following("close"), F.col("close")) - 1.0).alias("next_return")] if next_return else []))
    return df.select("ticker", "published_date", "target_up", volatility_col("_r", 20).alias("volatility_20"),
                     *(["next_return"] if next_return else []))


def forecast_outcomes(log: DataFrame, panel: DataFrame, next_return: bool = False) -> DataFrame:
    """Each surviving forecast with its realised outcome and error type.

    Kept only when the panel holds the ticker's ``as_of_date`` row and its
    label is known.  Both sides are keyed on ticker and day, so the join is
    a co-partitioned sort-merge join on that key.
    """
    fc = latest_emissions(log)
    out = outcomes(panel, next_return).where(F.col("target_up").isNotNull())
    joined = fc.join(
        out.withColumnRenamed("published_date", "as_of_date"), ["ticker", "as_of_date"], "inner"
    )
    return joined.select(
        *FORECAST_KEY, "forecast_id", "predicted_up", "predicted_proba", "target_up",
        error_type_col().alias("error_type"), "volatility_20", *(["next_return"] if next_return else []),
    )


def backtest(matched: DataFrame, max_move: float = 0.25) -> DataFrame:
    """Daily and compounded returns of following the forecasts, against holding every company.

    ``matched`` is :func:`forecast_outcomes` with ``next_return``.  The
    strategy holds the companies forecast to rise in equal parts, or nothing.
    Rows whose next return is unknown or beyond ``max_move``, a suspected
    corporate action, are left out.  Trading costs nothing.  Growth compounds
    over one row per trading day and model version.
    """
    held = F.col("predicted_up") == 1
    daily = (matched.where(F.abs("next_return") <= max_move).groupBy("model_version", "as_of_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(held).alias("n_held"), F.avg("next_return").alias("market_return"),
        F.coalesce(F.avg(F.when(held, F.col("next_return"))), F.lit(0.0)).alias("strategy_return")))
    so_far = Window.partitionBy("model_version").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("*", F.product(F.col("market_return") + 1.0).over(so_far).alias("market_growth"),
                        F.product(F.col("strategy_return") + 1.0).over(so_far).alias("strategy_growth"))
