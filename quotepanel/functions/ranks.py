"""Exact ranks, quantiles and ROC areas without gathering a group in one task.

A plain window ordered over a whole group, or Spark's exact ``percentile``,
holds every value of the group in one task.  Here ordered values are cut into
ranges instead: running totals add what the ranges before hold to an exact sum
inside each range, and quantiles sort only the ranges that a wanted position
falls into, after counting the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.session import materialize

#: A quantile is looked for in a range of about two in so many values.
QUANTILE_RANGES = 1000
#: Tables of up to this many groups are broadcast; larger ones join by shuffle.
BROADCAST_GROUPS = 100_000


def broadcast_if_few(groups: DataFrame) -> DataFrame:
    """``groups``, a stored table with a row for each group, marked for broadcast unless it is large."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``<w>_before``: the sum of ``w`` over earlier rows of the same group.

    ``df`` must be unique on ``group_cols + [order_col]`` and ``order_col``
    must be non-null.  "Earlier" means a smaller ``order_col``.  Rows are
    dealt out in ranges of groups and values together, so a large group is
    spread over many tasks.
    """
    order = [*group_cols, order_col]
    ranges = df.repartitionByRange(n_ranges, *order) if n_ranges else df.repartitionByRange(*order)
    tagged = materialize(ranges.withColumn("_range", F.spark_partition_id()))
    return totals_over_ranges(tagged, group_cols, order_col, weight_cols).drop("_range")


def totals_over_ranges(tagged: DataFrame, group_cols: Sequence[str], order_col: str,
                       weight_cols: Sequence[str]) -> DataFrame:
    """Running totals of rows whose ``_range`` rises with ``order_col`` within each group."""
    g = list(group_cols)
    totals = tagged.groupBy(*g, "_range").agg(*[F.sum(w).alias(f"_t_{w}") for w in weight_cols])
    before_range = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g,
        "_range",
        *[F.coalesce(F.sum(f"_t_{w}").over(before_range), F.lit(0)).alias(f"_o_{w}") for w in weight_cols],
    )
    inside = Window.partitionBy(*g, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, g + ["_range"], "inner")
    for w in weight_cols:
        out = out.withColumn(f"{w}_before", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return out.drop(*[f"_o_{w}" for w in weight_cols])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    n_ranges: int = QUANTILE_RANGES,
) -> DataFrame:
    """Linear-interpolated quantiles of the non-null values, per group.

    With the values sorted ascending and 0-based, quantile ``p`` lies at
    position ``(n - 1) * p``, interpolating between neighbours, like pandas'
    ``quantile`` and Spark's ``percentile``.  Returns ``group_cols``, ``n``
    (the non-null count) and one column per probability (``q0``, ``q1``, ...
    unless ``names`` is given).  A group with no values yields no row when
    grouped, and NULL quantiles with ``n = 0`` when not grouped.

    ``df`` is read twice.  The first pass sketches two values around each
    position; the second counts the values outside those ranges and keeps only
    the distinct ones inside.  Should a sketch miss, all values are ranked.
    """
    g = list(group_cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    vals = df.select(*g, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    around = [min(max(p + side / n_ranges, 0.0), 1.0) for p in probs for side in (-1, 1)]
    edges = materialize(vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", around, 10 * n_ranges).alias("_around")))
    near = broadcast_if_few(edges) if g else F.broadcast(edges)
    both = vals.join(near, g) if g else vals.crossJoin(near)
    low, high = (lambda i: F.col("_around")[2 * i]), (lambda i: F.col("_around")[2 * i + 1])
    wanted, passed = F.lit(False), F.lit(0)
    for i in range(len(probs)):
        wanted = wanted | F.col("_v").between(low(i), high(i))
        passed = passed + (F.col("_v") > low(i)).cast("int") + (F.col("_v") > high(i)).cast("int")
    counts = materialize(both.groupBy(*g, passed.alias("_range"), F.when(wanted, F.col("_v")).alias("_v"))
                         .agg(F.count(F.lit(1)).alias("_c")))
    ranked = totals_over_ranges(counts, g, "_v", ["_c"])
    ranked = ranked.join(near.drop("_around"), g) if g else ranked.crossJoin(near.drop("_around"))

    picks, cols, missed = [], [*g, F.coalesce("n", F.lit(0)).cast("long").alias("n")], F.lit(False)
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_c_before") <= k) & (k < F.col("_c_before") + F.col("_c"))
            picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{side}{i}"))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        missed = missed | lo.isNull() | hi.isNull()
        cols.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * (pos - F.floor(pos))).alias(names[i]))
    found = materialize(ranked.groupBy(*g).agg(F.max("n").alias("n"), *picks))
    if n_ranges > 1 and not found.where((F.col("n") > 0) & missed).isEmpty():
        return exact_quantiles(df, value_col, probs, g, names, n_ranges=1)
    return found.select(*cols)


def roc_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str] = (),
    n_ranges: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve, per group; tied scores count one half.

    Equals the share of (positive, negative) pairs where the positive scores
    higher.  Computed as ``sum(pos_s * (neg_below_s + neg_s / 2)) / (P * N)``
    over distinct scores ``s``, so no pairs are formed.  Returns
    ``group_cols``, ``n_pos``, ``n_neg`` and ``roc_auc`` (NULL without both
    classes).  Rows with a NULL label are ignored; a row with a NULL score
    counts among all pairs but never scores higher.
    """
    g = list(group_cols)
    lab = F.col(label_col)
    labelled = df.where(lab.isNotNull())
    sizes = labelled.groupBy(*g).agg(
        F.count_if(lab == 1).alias("n_pos"), F.count_if(lab == 0).alias("n_neg")
    )
    scored = materialize(
        labelled.where(F.col(score_col).isNotNull())
        .groupBy(*g, F.col(score_col).alias("_s"))
        .agg(F.count_if(lab == 1).alias("_pos"), F.count_if(lab == 0).alias("_neg"))
    )
    ranked = running_totals(scored, g, "_s", ["_neg"], n_ranges)
    area = ranked.groupBy(*g).agg(
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_num"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.coalesce(F.col("_num"), F.lit(0.0)) / (F.col("n_pos").cast("double") * F.col("n_neg")))
    if g:
        return sizes.join(area, g, "left").select(*g, "n_pos", "n_neg", auc.alias("roc_auc"))
    # One group: both sides are single-row aggregates.
    size_row, area_row = sizes.first(), area.first()
    spark = df.sparkSession
    one = spark.createDataFrame(
        [(size_row["n_pos"], size_row["n_neg"], area_row["_num"] if area_row else None)],
        "n_pos long, n_neg long, _num double",
    )
    return one.select("n_pos", "n_neg", auc.alias("roc_auc"))
