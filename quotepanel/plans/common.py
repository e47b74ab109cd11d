"""Inputs shared by the jobs: the landed tables and the panel built from them."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotepanel.operators.features import DEFAULT_CUTOFF, build_features
from quotepanel.operators.panel import panel_from_lines
from quotepanel.session import stored
from quotepanel.schemas import PRICE_COLUMNS
from quotepanel.sources.landing import read_price_lines
from quotepanel.sources.tables import read_table

log = logging.getLogger("quotepanel")

MIN_ROWS = 750


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_lines(spark, data_dir)


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_summary").select("ticker", "n_rows")


CLOSE = ("close",)
CLOSE_VOLUME = ("close", "volume")
NO_PRICES = ()


def panel(spark: SparkSession, data_dir: str, qualify: bool = True, keep_line_id: bool = False,
          columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """The panel of ``data_dir``: qualified by the ticker summary, or full.

    ``columns`` limits the price columns to those a job reads.
    """
    return panel_from_lines(lines(spark, data_dir), summary(spark, data_dir) if qualify else None,
                            MIN_ROWS, qualify, keep_line_id, columns)


def stored_panel(spark: SparkSession, data_dir: str, qualify: bool = True,
                 columns: Sequence[str] = CLOSE_VOLUME) -> DataFrame:
    """The panel's closes and volumes, written once because several passes read them."""
    return stored(panel(spark, data_dir, qualify, columns=columns), "panel")


def features(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The feature table of the qualified panel, which reads stored windows and may be read many times."""
    return build_features(stored_panel(spark, data_dir), cutoff)


def output_path(root: str, name: str) -> str:
    return os.path.join(root, name)


# DuckDB SQL over the landed tables (registered as views by name) stating
# what the panel is: tickers from file names, strictly parsed padded dates,
# NaN prices as NULL, and per ticker and day the line with the largest
# line_id.  The query SQL beside each job builds on these.
_EDGE = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"
LANDED_LINES_SQL = rf"""
SELECT line_id, ticker, landed_at,
       CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d{{2}}-\d{{2}}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS published_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume
FROM (
    SELECT *,
           regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS ticker,
           nullif(regexp_replace(published_date, '^{_EDGE}+|{_EDGE}+$', '', 'g'), '') AS date_text
    FROM price_lines
)
"""
VALID_LINES_SQL = f"""
SELECT * FROM ({LANDED_LINES_SQL}) WHERE published_date IS NOT NULL
"""
FULL_PANEL_SQL = f"""
SELECT ticker, published_date, open, high, low, close, volume, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, published_date ORDER BY line_id DESC) AS _rn
    FROM ({VALID_LINES_SQL})
)
WHERE _rn = 1
"""
PANEL_SQL = f"""
SELECT * FROM ({FULL_PANEL_SQL})
WHERE ticker IN (SELECT ticker FROM ticker_summary WHERE n_rows >= {MIN_ROWS})
"""
