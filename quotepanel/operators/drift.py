"""How far feature distributions have moved since training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.ranks import exact_quantiles
from quotepanel.operators.features import DEFAULT_CUTOFF, before
from quotepanel.schemas import FEATURE_COLUMNS

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def feature_drift(features: DataFrame, caps: dict, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per feature and holdout month: percentiles, their shift against training, and the share at a cap.

    ``caps`` are the ``{feature: (lower, upper)}`` that ``features`` was built
    with.  Return lags carry the caps of ``daily_return``; RSI features have
    none, so their ``capped_share`` is NULL.
    """

    def at_cap(feature: str):
        known = caps.get("daily_return" if feature.startswith("return_lag_") else feature)
        if known is None:
            return F.lit(None).cast("boolean")
        return F.col(feature).isin([float(c) for c in known if c is not None])

    long = features.select("published_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), at_cap(c).alias("capped"))
        for c in FEATURE_COLUMNS])).alias("_f")).select("published_date", "_f.*")
    holdout = long.where(~before(cutoff)).withColumn("month", F.trunc("published_date", "month"))
    key, names, probs = ["feature", "month"], list(PERCENTILES), list(PERCENTILES.values())
    sizes = holdout.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.avg(F.col("capped").cast("double")).alias("capped_share"))
    monthly = exact_quantiles(holdout, "value", probs, key, names).drop("n")
    trained = exact_quantiles(long.where(before(cutoff)), "value", probs, ["feature"], [f"_{n}" for n in names])
    return sizes.join(monthly, key).join(trained, "feature", "left").select(
        *key, "n_rows", *names, *[(F.col(n) - F.col(f"_{n}")).alias(f"{n}_shift") for n in names], "capped_share")
