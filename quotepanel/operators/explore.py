"""Profiles of a panel and its feature table: sizes, spans, spreads, outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.functions.histogram import equal_width_histogram
from quotepanel.functions.ranks import exact_quantiles
from quotepanel.operators.features import as_date
from quotepanel.operators.indicators import daily_returns, next_day_target_col, today_direction_col
from quotepanel.schemas import KEY
from quotepanel.session import materialize

HISTOGRAM_FEATURES = ["return_lag_1", "rsi_14", "volatility_20", "relative_volume"]


def history_length(panel: DataFrame) -> DataFrame:
    """Panel rows per ticker, longest first."""
    return panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.desc("n_rows"), "ticker")


def panel_profile(panel: DataFrame) -> DataFrame:
    """One row: panel rows, exact distinct tickers, first and last day."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )


def approx_panel_profile(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`panel_profile` with a HyperLogLog++ ticker count of relative error ``rsd``."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ticker", rsd).alias("n_tickers_approx"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )


def describe_column(df: DataFrame, col: str, integral: bool = True) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of ``col``."""
    values = df.select(F.col(col).alias("_x")).where(F.col("_x").isNotNull())
    stats = values.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("_x").cast("double")).alias("mean"),
        F.stddev_samp(F.col("_x").cast("double")).alias("std"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    quarts = exact_quantiles(values, "_x", [0.25, 0.5, 0.75], names=["q25", "q50", "q75"]).drop("n")
    typ = "long" if integral else "double"
    return stats.crossJoin(quarts).select(
        F.col("count").cast("long").alias("count"),
        "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        F.col("min").cast(typ).alias("min"),
        F.col("q25").cast("double").alias("q25"),
        F.col("q50").cast("double").alias("q50"),
        F.col("q75").cast("double").alias("q75"),
        F.col("max").cast(typ).alias("max"),
    )


def history_length_summary(panel: DataFrame) -> DataFrame:
    # One small row per ticker, read by every statistic: computed once.
    return describe_column(materialize(history_length(panel)), "n_rows")


def approx_history_quartiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """History-length quartiles from a bounded-memory sketch.

    ``percentile_approx`` returns input values whose rank error is at most
    ``count / accuracy``; count, min and max stay exact.
    """
    lengths = history_length(panel)
    return lengths.agg(
        F.count(F.lit(1)).alias("count"),
        F.min("n_rows").alias("min"),
        F.percentile_approx("n_rows", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("n_rows").alias("max"),
    ).select(
        F.col("count").cast("long"),
        F.col("min").cast("long"),
        F.col("_q")[0].cast("long").alias("q25"),
        F.col("_q")[1].cast("long").alias("q50"),
        F.col("_q")[2].cast("long").alias("q75"),
        F.col("max").cast("long"),
    )


def listings_per_year(panel: DataFrame) -> DataFrame:
    """Tickers per calendar year of their first panel day, ascending."""
    first = panel.groupBy("ticker").agg(F.min("published_date").alias("_first"))
    return (
        first.groupBy(F.year("_first").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_tickers"))
        .orderBy("year")
    )


def history_length_histogram(panel: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(materialize(history_length(panel)), "n_rows", bins)


def feature_histograms(features: DataFrame, columns: Sequence[str] = HISTOGRAM_FEATURES, bins: int = 50) -> DataFrame:
    """Per-feature equal-width histograms, all features in one grouped pass."""
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.feature", "_kv.value")
    return equal_width_histogram(long, "value", bins, group_cols=["feature"])


def price_history(panel: DataFrame, tickers: Sequence[str] = ("KXRB",)) -> DataFrame:
    """Date-ordered closes of the chosen tickers (exact, case-sensitive match)."""
    return panel.where(F.col("ticker").isin(list(tickers))).select(*KEY, "close").orderBy(*KEY)


def extreme_moves(panel: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Rows whose absolute daily return exceeds ``threshold``, largest signed return first."""
    r = daily_returns(panel)
    return r.where(F.abs("daily_return") > F.lit(threshold)).orderBy(F.desc("daily_return"), *KEY)


def extreme_move_share(panel: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Extreme moves counted against all panel rows, in percent."""
    r = daily_returns(panel)
    agg = r.agg(
        F.count_if(F.abs("daily_return") > F.lit(threshold)).alias("n_extreme"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        F.col("n_extreme").cast("long"),
        F.col("n_rows").cast("long"),
        F.try_divide(F.lit(100.0) * F.col("n_extreme"), F.col("n_rows")).alias("pct"),
    )


def top_extreme_moves(panel: DataFrame, threshold: float = 0.25, k: int = 10) -> DataFrame:
    """The ``k`` largest extreme moves by signed return, ranked 1 to ``k``."""
    top = extreme_moves(panel, threshold).limit(k)
    w = Window.orderBy(F.desc("daily_return"), *KEY)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *KEY, "close", "daily_return")


def class_balance(features: DataFrame, label: str = "target_up") -> DataFrame:
    """Share of each label value among labelled rows."""
    counts = features.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("n").cast("long"),
        (F.col("n") / F.sum("n").over(total)).alias("share"),
    ).orderBy(label)


def time_split_counts(features: DataFrame, cutoff="2025-01-01") -> DataFrame:
    """Rows and labelled rows on each side of the cutoff; both sides always present."""
    c = F.lit(as_date(cutoff))
    d = F.col("published_date")
    agg = features.agg(
        F.count_if(d < c).alias("train_rows"),
        F.count_if((d < c) & F.col("target_up").isNotNull()).alias("train_labelled"),
        F.count_if(d >= c).alias("test_rows"),
        F.count_if((d >= c) & F.col("target_up").isNotNull()).alias("test_labelled"),
    )
    return agg.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train_rows").cast("long").alias("n_rows"),
                 F.col("train_labelled").cast("long").alias("n_labelled")),
        F.struct(F.lit("test").alias("split"), F.col("test_rows").cast("long").alias("n_rows"),
                 F.col("test_labelled").cast("long").alias("n_labelled")),
    )).alias("_s")).select("_s.*")


def momentum_accuracy_by_ticker(panel: DataFrame, min_rows: int = 750, cutoff="2025-01-01",
                                min_test: int = 100) -> DataFrame:
    """Holdout accuracy of "tomorrow repeats today" per ticker with a long history.

    Directions and labels are computed over each whole history before the
    split, so the first test row still sees its previous close.
    """
    marked = panel.select(*KEY, today_direction_col().alias("today_direction"), next_day_target_col().alias("target_up"),
                          F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("_len"))
    test = marked.where(
        (F.col("_len") >= min_rows) & (F.col("published_date") >= F.lit(as_date(cutoff)))
        & F.col("today_direction").isNotNull() & F.col("target_up").isNotNull()
    )
    per = test.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("today_direction") == F.col("target_up")).cast("double")).alias("accuracy"),
    )
    return per.where(F.col("n_rows") >= min_test).select(
        "ticker", F.col("n_rows").cast("long"), "accuracy"
    ).orderBy(F.desc("accuracy"), "ticker")


def panel_gaps(panel: DataFrame) -> DataFrame:
    """Runs of trading days on which a ticker has no row between its first and last.

    Trading days are the days on which any ticker has a row, so holidays are
    no gaps.  ``panel`` is read twice and should be stored.  The calendar has
    one row per trading day, some thousands, which bounds its unpartitioned
    window and its broadcast.
    """
    days = Window.orderBy("published_date")
    calendar = panel.select("published_date").distinct().select(
        "published_date", F.row_number().over(days).alias("_day"),
        F.lag("published_date").over(days).alias("last_missing"), F.lead("published_date").over(days).alias("_next"))
    own = Window.partitionBy("ticker").orderBy("published_date")
    rows = panel.select(*KEY).join(F.broadcast(calendar), "published_date").select(
        "ticker", "last_missing", F.lag("_next").over(own).alias("first_missing"),
        (F.col("_day") - F.lag("_day").over(own) - 1).cast("long").alias("n_missing"))
    return rows.where("n_missing > 0").select("ticker", "first_missing", "last_missing", "n_missing")
