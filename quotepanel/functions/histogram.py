"""Equal-width histograms computed on the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.ranks import broadcast_if_few
from quotepanel.session import materialize


def equal_width_histogram(
    df: DataFrame, value_col: str, bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Counts of the non-null values in ``bins`` equal-width bins, per group.

    Bins run from the minimum to the maximum; bin ``i`` (0-based) covers
    ``[start, end)`` and the last bin also holds the maximum.  When the minimum
    equals the maximum the range widens by 0.5 each way.  Edges are
    ``min + i * (max - min) / bins`` with the last edge exactly the maximum, and
    each value is placed by comparing it with those edges, so no value falls
    between bins through rounding.  Every bin gets a row, empty ones with
    ``n = 0``.  Returns ``group_cols``, ``bin``, ``bin_start``, ``bin_end``, ``n``.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    vals = df.select(*g, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    lo_raw, hi_raw = F.min("_v"), F.max("_v")
    stats = vals.groupBy(*g).agg(lo_raw.alias("_min"), hi_raw.alias("_max"))
    stats = stats.select(
        *g,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if not g:
        stats = stats.where(F.col("_lo").isNotNull())

    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(i * F.col("_step") + F.col("_lo"))

    if g:
        # Joined by shuffle, all values of a group would meet in one task.
        stats = broadcast_if_few(materialize(stats))
        placed = vals.join(stats, g, "inner")
    else:
        row = stats.first()
        placed = vals.select(
            "_v",
            F.lit(row["_lo"] if row else None).alias("_lo"),
            F.lit(row["_hi"] if row else None).alias("_hi"),
            F.lit(row["_step"] if row else None).alias("_step"),
        )
    guess = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    placed = placed.withColumn("_g", guess)
    idx = (
        F.when((F.col("_v") < edge(F.col("_g"))) & (F.col("_g") > 0), F.col("_g") - 1)
        .when((F.col("_v") >= edge(F.col("_g") + 1)) & (F.col("_g") < bins - 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = placed.groupBy(*g, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = stats.select(*g, "_lo", "_hi", "_step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = frame.join(counts, g + ["bin"], "left")
    return out.select(
        *g,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    ).orderBy(*g, "bin")
