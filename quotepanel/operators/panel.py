"""From landed lines to the clean daily panel.

The panel is unique on ``(ticker, published_date)``.  When a day arrives more
than once, the line latest in file order (the largest ``line_id``) wins as a
whole line, even if its close is NULL.  The winner is picked with a grouped
``max`` over a struct led by ``line_id``: Spark combines it map-side, so a
ticker whose days are fetched many times sends at most one candidate per day
and task through the shuffle instead of every repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.schemas import KEY, PRICE_COLUMNS
from quotepanel.sources.landing import quarantined_lines, tag_lines, valid_lines


def qualify_tickers(summary: DataFrame, min_rows: int = 750) -> DataFrame:
    """Tickers whose summary count reaches ``min_rows`` (inclusive)."""
    return summary.where(F.col("n_rows") >= min_rows).select("ticker").distinct()


def line_counts(lines: DataFrame) -> DataFrame:
    """Raw line count per ticker, before any parsing or deduplication."""
    tagged = lines.select(F.col("ticker")) if "ticker" in lines.columns else tag_lines(lines).select("ticker")
    return tagged.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))


def restrict_to_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep rows of the given tickers (a semi join; the list is never exploded)."""
    return df.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def dedup_keep_last(valid: DataFrame, keep_line_id: bool = False,
                    columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """One row per ticker and day: the whole line with the largest ``line_id``.

    ``columns`` names the price columns to keep.  The winner depends on
    ``line_id`` alone, so a job that needs only the close carries only the
    close through the shuffle, and the scan reads only what is carried.
    """
    last = F.max(F.struct("line_id", *columns)).alias("_last")
    out = valid.groupBy(*KEY).agg(last)
    cols = [*KEY, *[F.col(f"_last.{c}").alias(c) for c in columns]]
    if keep_line_id:
        cols.append(F.col("_last.line_id").alias("line_id"))
    return out.select(*cols)


def panel_from_lines(
    lines: DataFrame,
    summary: DataFrame | None = None,
    min_rows: int = 750,
    qualify: bool = True,
    keep_line_id: bool = False,
    columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """The panel of ``lines``, restricted to tickers the summary qualifies.

    ``lines`` are raw landed lines.  With ``qualify`` false, or no summary,
    every ticker is kept.  Lines with a missing or malformed date leave the
    panel; see :func:`quarantine` for where they go.
    """
    tagged = tag_lines(lines)
    if qualify and summary is not None:
        tagged = restrict_to_tickers(tagged, qualify_tickers(summary, min_rows))
    return dedup_keep_last(valid_lines(tagged), keep_line_id, columns)


def panel_counted(lines: DataFrame, min_rows: int = 750, keep_line_id: bool = False) -> DataFrame:
    """The panel of the tickers with at least ``min_rows`` raw lines.

    Repeated and malformed lines count towards qualification but never
    appear in the result.  Lines are counted as they are reduced to one row
    for each day, so the counts need no shuffle of raw lines.
    """
    days = tag_lines(lines).groupBy("ticker", F.col("trade_date").alias("published_date")).agg(
        F.count(F.lit(1)).alias("_lines"), F.max(F.struct("line_id", *PRICE_COLUMNS)).alias("_last"))
    days = days.withColumn("_lines", F.sum("_lines").over(Window.partitionBy("ticker")))
    kept = days.where((F.col("_lines") >= min_rows) & F.col("published_date").isNotNull())
    return kept.select(*KEY, *[f"_last.{c}" for c in PRICE_COLUMNS], *(["_last.line_id"] if keep_line_id else []))


def quarantine(lines: DataFrame, summary: DataFrame | None = None, min_rows: int = 750,
               qualify: bool = True) -> DataFrame:
    """Lines of the kept tickers whose date is missing or malformed, with a reason."""
    tagged = tag_lines(lines)
    if qualify and summary is not None:
        tagged = restrict_to_tickers(tagged, qualify_tickers(summary, min_rows))
    return quarantined_lines(tagged)


def sort_panel(panel: DataFrame) -> DataFrame:
    """Order by ticker, then date (a range-partitioned global sort)."""
    return panel.orderBy(*KEY)


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel as Parquet sorted by ticker and date, replacing the old one."""
    sort_panel(panel).write.mode("overwrite").parquet(path)


def panel_summary(panel: DataFrame) -> dict:
    """Row count, ticker count and date range of a panel, as a small dict."""
    row = panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    ).first()
    return row.asDict()
