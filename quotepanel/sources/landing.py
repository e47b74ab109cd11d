"""Landed price lines: typed scan, ticker tagging, date parsing and quarantine.

Each landed line carries its file path, the time of the fetch that delivered
it and its position in the landing log (``line_id``: within one file a larger
id is a later line).  The columns below are derived once, right after the scan,
so every later operator shares the same reading of a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.functions.numeric import nan_to_null
from quotepanel.functions.text import date_status, parse_trade_date, ticker_from_path
from quotepanel.schemas import PRICE_COLUMNS, PRICE_LINE_SCHEMA
from quotepanel.sources.tables import read_table

PRICE_LINES = "price_lines"


def read_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the landed lines of ``data_dir`` with the declared column types."""
    df = read_table(spark, data_dir, PRICE_LINES)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_LINE_SCHEMA.fields])


def ticker_col(path: str = "file_path") -> Column:
    return ticker_from_path(path).alias("ticker")


def tag_lines(lines: DataFrame) -> DataFrame:
    """Add ``ticker``, the parsed ``trade_date`` and its ``date_status``.

    Prices are cleaned on the way: NaN becomes NULL.  The raw date text stays
    in ``published_date`` so quarantined lines keep what arrived.
    """
    cleaned = [nan_to_null(c).alias(c) if c != "volume" else F.col(c) for c in PRICE_COLUMNS]
    keep = [c for c in lines.columns if c not in PRICE_COLUMNS]
    return lines.select(
        *keep,
        *cleaned,
        ticker_col(),
        parse_trade_date("published_date").alias("trade_date"),
        date_status("published_date").alias("date_status"),
    )


def valid_lines(tagged: DataFrame) -> DataFrame:
    """Lines whose date parsed; the date replaces the raw text."""
    return tagged.where(F.col("trade_date").isNotNull()).drop("published_date").withColumnRenamed(
        "trade_date", "published_date"
    )


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    """Lines with a missing or malformed date, with the reason in ``reason``."""
    return tagged.where(F.col("date_status") != "ok").select(
        "line_id", "file_path", "ticker", "landed_at", "published_date", *PRICE_COLUMNS,
        F.col("date_status").alias("reason"),
    )
