"""Audits of landed lines: what arrived, how clean it is, what to fetch again.

All of them are aggregates keyed by ticker or by ticker and day, computed
with partial aggregation, so a ticker that is fetched far more often than
the rest adds map-side work but never a single oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.sources.landing import tag_lines


def ticker_quality_report(lines: DataFrame) -> DataFrame:
    """Raw history per landed ticker before cleaning.

    Counts all lines, distinct valid dates, repeats, malformed and missing
    dates and missing closes, with the valid date range.  Distinct dates are
    counted in two steps (per ticker and day, then per ticker).
    """
    t = tag_lines(lines)
    ok = F.col("date_status") == "ok"
    per_day = t.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(ok).alias("_valid"),
        F.count_if(F.col("date_status") == "malformed_date").alias("_bad"),
        F.count_if(F.col("date_status") == "missing_date").alias("_missing"),
        F.count_if(F.col("close").isNull()).alias("_null_close"),
    )
    agg = per_day.groupBy("ticker").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.col("trade_date")).alias("n_dates"),
        F.sum("_valid").alias("_valid"),
        F.sum("_bad").alias("n_bad_dates"),
        F.sum("_missing").alias("n_missing_dates"),
        F.sum("_null_close").alias("n_null_close"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return agg.select(
        "ticker",
        F.col("n_rows").cast("long"),
        F.col("n_dates").cast("long"),
        (F.col("_valid") - F.col("n_dates")).cast("long").alias("n_repeated"),
        F.col("n_bad_dates").cast("long"),
        F.col("n_missing_dates").cast("long"),
        F.col("n_null_close").cast("long"),
        "first_date",
        "last_date",
    ).orderBy("ticker")


def ticker_summary(report: DataFrame) -> DataFrame:
    """The ``ticker, n_rows`` summary that qualifies tickers for the panel."""
    return report.select("ticker", "n_rows")


def restatement_report(lines: DataFrame) -> DataFrame:
    """Ticker-days whose lines disagree on the close (NULL counts as a value)."""
    t = tag_lines(lines).where(F.col("date_status") == "ok")
    agg = t.groupBy("ticker", F.col("trade_date").alias("published_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.count_distinct("close") + F.max(F.col("close").isNull().cast("int"))).alias("n_closes"),
        F.min(F.struct("line_id", "close")).alias("_first"),
        F.max(F.struct("line_id", "close")).alias("_last"),
    )
    return agg.where(F.col("n_closes") >= 2).select(
        "ticker", "published_date", F.col("n_lines").cast("long"), F.col("n_closes").cast("long"),
        F.col("_first.close").alias("first_close"), F.col("_last.close").alias("final_close"),
    ).orderBy("ticker", "published_date")


def late_lines(lines: DataFrame) -> DataFrame:
    """First arrivals of a date after a newer date of the same ticker had landed.

    Only the first line of each ticker and day can be late, and the newest
    date among a ticker's earlier lines is already reached by earlier first
    lines.  So the running maximum runs over first arrivals alone: at most
    one row per ticker and day, whatever the number of repeats.
    """
    t = tag_lines(lines).where(F.col("date_status") == "ok")
    first = t.groupBy("ticker", F.col("trade_date").alias("published_date")).agg(
        F.min(F.struct("line_id", "landed_at")).alias("_f"))
    first = first.select("ticker", "published_date", F.col("_f.line_id").alias("line_id"),
                         F.col("_f.landed_at").alias("landed_at"))
    w = Window.partitionBy("ticker").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = first.withColumn("prior_max_date", F.max("published_date").over(w))
    return marked.where(F.col("published_date") < F.col("prior_max_date")).select(
        "line_id", "ticker", "published_date", "prior_max_date", "landed_at"
    ).orderBy("line_id")


def landing_freshness(lines: DataFrame) -> DataFrame:
    """Last fetch, last valid day, fetch count and lag in days per landed ticker."""
    t = tag_lines(lines)
    agg = t.groupBy("ticker").agg(
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("landed_at").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("trade_date").alias("last_date"),
    )
    return agg.select(
        "ticker", "last_landed_at", F.col("n_fetches").cast("long"), F.col("n_lines").cast("long"), "last_date",
        F.date_diff(F.to_date("last_landed_at"), F.col("last_date")).cast("int").alias("lag_days"),
    ).orderBy("ticker")


def landed_counts(lines: DataFrame) -> DataFrame:
    return tag_lines(lines).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_lines"))


def ingest_audit(expected: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct expected ticker marked ``ok`` or ``missing`` with its line count."""
    exp = expected.select("ticker").distinct()
    joined = exp.join(landed_counts(lines), "ticker", "left")
    return joined.select(
        "ticker",
        F.when(F.col("n_lines").isNotNull(), F.lit("ok")).otherwise(F.lit("missing")).alias("status"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    ).orderBy("ticker")


def audit_tally(audit: DataFrame) -> DataFrame:
    """One row: ok, missing and total expected tickers."""
    return audit.agg(
        F.count_if(F.col("status") == "ok").cast("long").alias("ok"),
        F.count_if(F.col("status") == "missing").cast("long").alias("missing"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def retry_worklist(expected: DataFrame, lines: DataFrame) -> DataFrame:
    """Expected tickers with no landed line yet (anti join, case-sensitive)."""
    landed = landed_counts(lines).select("ticker")
    return expected.select("ticker").distinct().join(landed, "ticker", "left_anti").orderBy("ticker")


def silences(landings: DataFrame, max_days: int = 7) -> DataFrame:
    """Times of over ``max_days`` days in which nothing landed for a ticker, though lines of others did.

    ``landings`` has each ``ticker`` and ``landed_at`` once.  The latest
    landing of all tickers is the present; a silence that lasts until then
    has no ``resumed_at``.
    """
    following = F.lead("landed_at").over(Window.partitionBy("ticker").orderBy("landed_at"))
    now = landings.agg(F.max("landed_at").alias("_now"))
    limit = F.col("landed_at") + F.expr(f"INTERVAL {max_days * 24} HOURS")
    return (landings.withColumn("resumed_at", following).crossJoin(F.broadcast(now))
            .where(F.coalesce("resumed_at", "_now") > limit)
            .select("ticker", F.col("landed_at").alias("silent_since"), "resumed_at"))
