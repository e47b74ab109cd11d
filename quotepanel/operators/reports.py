"""Stored metrics reports: flatten, choose the model to keep, recheck the arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.numeric import ratio_or_zero

METRICS = ["accuracy", "precision", "recall", "f1"]


def metrics_table(runs: DataFrame) -> DataFrame:
    """One row per model entry of each run, with a chance-level AUC where none is stored."""
    flat = runs.select("run_id", F.posexplode("results").alias("_pos", "r"))
    return flat.select(
        "run_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("r.model").alias("model"),
        *[F.col(f"r.{m}").alias(m) for m in METRICS],
        F.col("r.roc_auc").alias("roc_auc"),
        F.coalesce(F.col("r.roc_auc"), F.lit(0.5)).alias("auc_for_comparison"),
    ).orderBy("run_id", "position")


def select_best_model(runs: DataFrame) -> DataFrame:
    """Per run, the fitted model with the higher AUC; the forest wins an exact tie."""
    flat = runs.select("run_id", F.explode_outer("results").alias("r"))
    eligible = F.col("r.model").isin("logistic", "forest") & F.col("r.roc_auc").isNotNull()
    prefer = F.when(F.col("r.model") == "forest", F.lit(1)).otherwise(F.lit(0))
    best = F.max(F.when(eligible, F.struct(F.col("r.roc_auc").alias("auc"), prefer.alias("p"),
                                            F.col("r.model").alias("model"))))
    agg = flat.groupBy("run_id").agg(best.alias("_b"))
    return agg.select("run_id", F.col("_b.model").alias("chosen_model"), F.col("_b.auc").alias("chosen_auc")) \
        .orderBy("run_id")


def _cell(m: Column, i: int, j: int) -> Column:
    return F.try_element_at(F.try_element_at(m, F.lit(i + 1)), F.lit(j + 1))


def metrics_recheck(runs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Recompute each entry's metrics from its confusion matrix and compare."""
    flat = runs.select("run_id", F.posexplode("results").alias("_pos", "r"))
    m = F.col("r.confusion_matrix")
    well_formed = (
        m.isNotNull() & (F.size(m) == 2)
        & (F.size(F.try_element_at(m, F.lit(1))) == 2) & (F.size(F.try_element_at(m, F.lit(2))) == 2)
        & _cell(m, 0, 0).isNotNull() & _cell(m, 0, 1).isNotNull()
        & _cell(m, 1, 0).isNotNull() & _cell(m, 1, 1).isNotNull()
    )
    df = flat.select(
        "run_id", (F.col("_pos") + 1).cast("int").alias("position"), F.col("r.model").alias("model"),
        *[F.col(f"r.{x}").alias(f"s_{x}") for x in METRICS],
        well_formed.alias("_ok"),
        _cell(m, 0, 0).alias("tn"), _cell(m, 0, 1).alias("fp"), _cell(m, 1, 0).alias("fn"), _cell(m, 1, 1).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    recomputed = {
        "accuracy": ratio_or_zero(tn + tp, tn + fp + fn + tp),
        "precision": precision,
        "recall": recall,
        "f1": ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall),
    }
    diffs = [F.abs(F.col(f"s_{x}") - recomputed[x]) for x in METRICS]
    # A missing stored metric cannot be confirmed: treat it as an infinite gap.
    diffs = [F.coalesce(d, F.lit(float("inf"))) for d in diffs]
    max_diff = F.when(F.col("_ok"), F.greatest(*diffs))
    out = df.select(
        "run_id", "position", "model",
        F.when(F.col("_ok"), (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))).cast("long").alias("n"),
        max_diff.alias("max_abs_diff"),
    )
    return out.withColumn(
        "consistent", F.coalesce(F.col("max_abs_diff") <= F.lit(tolerance), F.lit(False))
    ).orderBy("run_id", "position")
