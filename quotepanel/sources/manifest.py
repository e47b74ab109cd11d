"""The repository file listing and the hand-kept ticker list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.functions.text import strip_space


def manifest_tickers(tree: DataFrame, prefix: str = "data/company-wise/", suffix: str = ".csv") -> DataFrame:
    """Tickers named by a file listing with one ``path`` per entry.

    Keeps paths that start with ``prefix`` and end with ``suffix`` (both
    case-sensitive), takes the last ``/``-separated segment and removes every
    occurrence of ``.csv``.  No deduplication: a ticker listed both at the top
    level and under ``old/`` appears twice.
    """
    path = F.col("path")
    kept = tree.where(path.startswith(prefix) & path.endswith(suffix))
    return kept.select(F.replace(F.substring_index(path, "/", -1), F.lit(".csv"), F.lit("")).alias("ticker"))


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON listing ``{"tree": [{"path": ...}, ...]}`` as one row per entry; without ``tree`` it is an error."""
    doc = spark.read.option("multiLine", True).schema("tree array<struct<path: string>>").json(path)
    if not doc.where(F.col("tree").isNotNull()).limit(1).count():
        raise ValueError(f"{path} has no list of entries called 'tree'")
    return doc.select(F.explode("tree").alias("entry")).select("entry.path")


def write_ticker_list(tickers: DataFrame, path: str) -> None:
    """Write tickers as text, one per line, replacing the old list."""
    tickers.select(F.col("ticker").cast("string").alias("value")).write.mode("overwrite").text(path)


def clean_ticker_lines(lines: DataFrame, line_col: str = "line", number_col: str | None = "line_no") -> DataFrame:
    """Strip surrounding white space from each line and drop blank ones.

    Inner characters and case are kept, so ``abcde`` and ``ABCDE`` differ.
    Repeated lines stay as repeated rows.
    """
    ticker = strip_space(line_col)
    cols = ([F.col(number_col).alias("line_no")] if number_col else []) + [ticker.alias("ticker")]
    return lines.select(*cols).where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
