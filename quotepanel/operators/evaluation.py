"""Evaluation of direction forecasts: error types, slices, matrices, scores.

Every operator takes a scored table (``target_up``, ``predicted_up`` and,
where needed, ``predicted_proba`` or ``volatility_20``) and optional group
columns such as ``model_version`` or ``model``.  None of them needs a fitted
model, so the same code checks logged forecasts, baselines and models.
All slices are partial-then-final aggregates; ranks and quantiles use the
range-split exact methods so no group is gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.functions.histogram import equal_width_histogram
from quotepanel.functions.numeric import ratio_or_zero
from quotepanel.functions.ranks import exact_quantiles, roc_auc, running_totals
from quotepanel.schemas import MODEL_ORDER
from quotepanel.session import materialize

BUCKETS = ["low", "medium", "high"]


def hit() -> Column:
    return (F.col("predicted_up") == F.col("target_up")).cast("double")


def error_type_col() -> Column:
    """``correct``, ``false_positive`` (said up, was not) or ``false_negative``."""
    return (
        F.when(F.col("predicted_up") == F.col("target_up"), F.lit("correct"))
        .when((F.col("predicted_up") == 1) & (F.col("target_up") == 0), F.lit("false_positive"))
        .otherwise(F.lit("false_negative"))
    )


def label_errors(scored: DataFrame) -> DataFrame:
    return scored.withColumn("error_type", error_type_col())


def error_breakdown(scored: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Share of each error type within each group."""
    g = list(group_cols)
    df = scored if "error_type" in scored.columns else label_errors(scored)
    counts = df.groupBy(*g, "error_type").agg(F.count(F.lit(1)).alias("n"))
    totals = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_total"))
    out = counts.join(F.broadcast(totals), g, "inner") if g else counts.crossJoin(totals)
    return out.select(*g, "error_type", F.col("n").cast("long"), (F.col("n") / F.col("_total")).alias("share")) \
        .orderBy(*g, F.desc("share"), "error_type")


def accuracy_by_ticker(scored: DataFrame, group_cols: Sequence[str] = ("model_version",),
                       min_rows: int = 100) -> DataFrame:
    """Rows and accuracy per group and ticker with at least ``min_rows`` rows, best first."""
    g = list(group_cols)
    per = scored.groupBy(*g, "ticker").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit()).alias("accuracy"))
    return per.where(F.col("n_rows") >= min_rows).select(*g, "ticker", F.col("n_rows").cast("long"), "accuracy") \
        .orderBy(F.desc("accuracy"), "ticker", *g)


def accuracy_spread(per_ticker: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Unweighted mean and sample deviation of per-ticker accuracy."""
    g = list(group_cols)
    return per_ticker.groupBy(*g).agg(
        F.count(F.lit(1)).cast("long").alias("n_tickers"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_samp("accuracy").alias("sd_accuracy"),
    ).select(*g, "n_tickers", "mean_accuracy",
             F.when(F.col("n_tickers") > 1, F.col("sd_accuracy")).alias("sd_accuracy")).orderBy(*g)


def best_worst_tickers(per_ticker: DataFrame, group_cols: Sequence[str] = ("model_version",), k: int = 10) -> DataFrame:
    """The first and last ``k`` tickers by accuracy (descending, then ticker).

    Both lists keep the descending order.  Each is a ``row_number() <= k``
    filter, which Spark runs as a per-task top-k before the shuffle.
    """
    g = list(group_cols)
    down = Window.partitionBy(*g).orderBy(F.desc("accuracy"), F.asc("ticker"))
    up = Window.partitionBy(*g).orderBy(F.asc("accuracy"), F.desc("ticker"))
    best = per_ticker.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= k) \
        .withColumn("list", F.lit("best"))
    worst = per_ticker.withColumn("_rn", F.row_number().over(up)).where(F.col("_rn") <= k)
    sizes = worst.groupBy(*g).agg(F.max("_rn").alias("_m"))
    worst = (worst.join(sizes, g, "inner") if g else worst.crossJoin(sizes)) \
        .withColumn("rank", F.col("_m") - F.col("_rn") + 1).withColumn("list", F.lit("worst"))
    cols = [*g, "list", F.col("rank").cast("int").alias("rank"), "ticker", "n_rows", "accuracy"]
    return best.select(*cols).unionByName(worst.select(*cols)).orderBy(*g, "list", "rank")


def volatility_edges(rows: DataFrame, col: str = "volatility_20", group_cols: Sequence[str] = ("model_version",),
                     q: int = 3) -> DataFrame:
    """Per group: min, the interpolated ``1/q ... (q-1)/q`` quantiles and max of ``col``.

    Raises ``ValueError`` when two of those edges coincide, since equal
    values must share a bucket and the buckets would then be ill-defined.
    """
    g = list(group_cols)
    probs = [0.0] + [i / q for i in range(1, q)] + [1.0]
    names = [f"_e{i}" for i in range(len(probs))]
    edges = exact_quantiles(rows, col, probs, group_cols=g, names=names)
    checked = edges.collect()
    for r in checked:
        vals = [r[n] for n in names]
        if len(set(vals)) < len(vals):
            label = ", ".join(f"{c}={r[c]}" for c in g) or "all rows"
            raise ValueError(f"duplicate volatility bucket edges for {label}: {vals}")
    return edges


def volatility_buckets(scored: DataFrame, col: str = "volatility_20",
                       group_cols: Sequence[str] = ("model_version",), labels: Sequence[str] = BUCKETS) -> DataFrame:
    """Assign each row with a known ``col`` to its group's quantile bucket.

    Buckets are right-closed and the first includes the minimum, so equal
    values always share a bucket.  The edge table has one row per group and
    is broadcast.
    """
    g = list(group_cols)
    q = len(labels)
    rows = scored.where(F.col(col).isNotNull())
    edges = volatility_edges(rows, col, g, q)
    joined = rows.join(F.broadcast(edges), g, "inner") if g else rows.crossJoin(F.broadcast(edges))
    bucket = F.lit(labels[-1])
    for i in range(q - 1, 0, -1):
        bucket = F.when(F.col(col) <= F.col(f"_e{i}"), F.lit(labels[i - 1])).otherwise(bucket)
    return joined.withColumn("volatility_bucket", bucket).drop(*[c for c in joined.columns if c.startswith("_e")], "n")


def bucket_order(labels: Sequence[str] = BUCKETS) -> Column:
    out = F.lit(len(labels))
    for i in range(len(labels) - 1, -1, -1):
        out = F.when(F.col("volatility_bucket") == labels[i], F.lit(i)).otherwise(out)
    return out


def accuracy_by_bucket(bucketed: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    g = list(group_cols)
    per = bucketed.groupBy(*g, "volatility_bucket").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(hit()).alias("accuracy"))
    return per.orderBy(*g, bucket_order()).select(*g, "volatility_bucket", "n_rows", "accuracy")


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """``tn, fp, fn, tp`` per group; rows are the actual class."""
    g = list(group_cols)
    a, p = F.col("target_up"), F.col("predicted_up")
    agg = scored.groupBy(*g).agg(
        F.count_if((a == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((a == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((a == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((a == 1) & (p == 1)).cast("long").alias("tp"),
    )
    return agg


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    g = list(group_cols)
    c = confusion_counts(scored, g)
    return c.select(*g, "tn", "fp", "fn", "tp", matrix_col().alias("confusion_matrix")).orderBy(*g)


def matrix_col() -> Column:
    return F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))


def metric_cols(tn="tn", fp="fp", fn="fn", tp="tp") -> list[Column]:
    """Accuracy, and precision, recall and F1 of class 1; 0 for a zero denominator."""
    tn, fp, fn, tp = (F.col(x).cast("double") for x in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    f1 = ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)
    return [ratio_or_zero(tn + tp, n).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), f1.alias("f1")]


def classification_metrics(scored: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    g = list(group_cols)
    c = confusion_counts(scored, g)
    n = (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("long").alias("n")
    return c.select(*g, n, *metric_cols()).orderBy(*g)


def score_auc(scored: DataFrame, group_cols: Sequence[str] = ("model_version",),
              score_col: str = "predicted_proba") -> DataFrame:
    """Exact ROC area per group; NULL when a class is missing."""
    g = list(group_cols)
    return roc_auc(scored, "target_up", score_col, g).orderBy(*g)


def accuracy_histogram(per_ticker: DataFrame, group_cols: Sequence[str] = ("model_version",), bins: int = 25) -> DataFrame:
    return equal_width_histogram(per_ticker, "accuracy", bins, group_cols=list(group_cols))


def daily_accuracy(scored: DataFrame, date_col: str = "as_of_date",
                   group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    g = list(group_cols)
    return scored.groupBy(*g, date_col).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("predicted_up") == 1).cast("long").alias("n_predicted_up"),
        F.count_if(F.col("target_up") == 1).cast("long").alias("n_actual_up"),
        F.avg(hit()).alias("accuracy"),
    ).orderBy(*g, date_col)


def model_position(model: Column) -> Column:
    out = F.lit(len(MODEL_ORDER) + 1)
    for i in range(len(MODEL_ORDER) - 1, -1, -1):
        out = F.when(model == MODEL_ORDER[i], F.lit(i + 1)).otherwise(out)
    return out


def calibration(scored: DataFrame, group_cols: Sequence[str] = ("model_version",), q: int = 10) -> DataFrame:
    """Observed up-share in each of ``q`` equal parts of the predicted probabilities, per group.

    A row's part follows from the share of its group's rows with a smaller
    probability, so equal probabilities share a part and a part can be empty.
    Rows without a probability are left out.
    """
    g = list(group_cols)
    p = F.col("predicted_proba")
    counts = materialize(scored.where(p.isNotNull() & ~F.isnan(p)).groupBy(*g, "predicted_proba").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("target_up") == 1).alias("_up")))
    sizes = counts.groupBy(*g).agg(F.sum("_n").alias("_all"))
    ranked = running_totals(counts, g, "predicted_proba", ["_n"]).join(sizes, g)
    part = (F.floor(F.try_divide(F.col("_n_before") * q, F.col("_all"))) + 1).cast("int")
    n = F.sum("_n")
    return ranked.groupBy(*g, part.alias("decile")).agg(
        n.alias("n_rows"), F.min(p).alias("min_proba"), F.max(p).alias("max_proba"),
        (F.sum(p * F.col("_n")) / n).alias("mean_proba"), (F.sum("_up") / n).alias("up_share"))


def two_sided_p(z: Column | str) -> Column:
    """Probability that a standard normal variable lies at least as far from 0 as ``z``."""

    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")

    return tail(z)


def skill_test(per_ticker: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Whether each ticker's accuracy differs from its group's by more than chance.

    ``per_ticker`` has ``n_rows`` and ``accuracy``.  The p-values are adjusted
    for the number of tickers tested (Bonferroni), and NULL where every
    forecast of the group is right or every one wrong.
    """
    g = list(group_cols)
    group = Window.partitionBy(*g)
    expected = F.col("expected_accuracy")
    right = F.round(F.col("accuracy") * F.col("n_rows"))
    df = per_ticker.select(*g, "ticker", "n_rows", "accuracy",
                           (F.sum(right).over(group) / F.sum("n_rows").over(group)).alias("expected_accuracy"),
                           F.count(F.lit(1)).over(group).alias("_tests"))
    z = F.try_divide(F.col("accuracy") - expected, F.sqrt(expected * (1 - expected) / F.col("n_rows")))
    df = df.withColumn("z_score", z).withColumn("p_value", two_sided_p("z_score"))
    capped = F.when(F.col("p_value").isNotNull(), F.least(F.col("p_value") * F.col("_tests"), F.lit(1.0)))
    return df.withColumn("adjusted_p_value", capped).drop("_tests")
