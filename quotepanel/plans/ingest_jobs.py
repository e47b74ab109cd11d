"""Jobs over what has landed: ticker lists, download tallies and line audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotepanel.operators import ingest
from quotepanel.plans.common import LANDED_LINES_SQL, VALID_LINES_SQL, lines, log, output_path
from quotepanel.session import work_dir
from quotepanel.sources.manifest import clean_ticker_lines, manifest_tickers, read_manifest_json, write_ticker_list
from quotepanel.sources.sinks import write_csv_report, write_text_lines
from quotepanel.sources.tables import read_table


def expected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ticker_lines(read_table(spark, data_dir, "ticker_list"))


def manifest_ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers of the file listing, written as a text list and read back."""
    return stored_ticker_list(spark, read_table(spark, data_dir, "repo_tree"))


def json_ticker_list(spark: SparkSession, listing_path: str) -> DataFrame:
    """The same from the listing's JSON document, as the hosting service delivers it."""
    return stored_ticker_list(spark, read_manifest_json(spark, listing_path))


def stored_ticker_list(spark: SparkSession, tree: DataFrame) -> DataFrame:
    path = output_path(work_dir(spark, "manifest_ticker_list"), "tickers.txt")
    write_ticker_list(manifest_tickers(tree), path)
    return spark.read.text(path).withColumnRenamed("value", "ticker")


def read_ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_tickers(spark, data_dir).orderBy("line_no")


_EXPECTED_SQL = r"""
SELECT DISTINCT ticker FROM (
    SELECT regexp_replace(line, '^[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]+$',
                          '', 'g') AS ticker
    FROM ticker_list)
WHERE ticker <> ''
"""
_LANDED_SQL = r"""
SELECT regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS ticker, count(*)::BIGINT AS n_lines
FROM price_lines GROUP BY 1
"""
INGEST_AUDIT_SQL = f"""
SELECT e.ticker, CASE WHEN l.n_lines IS NULL THEN 'missing' ELSE 'ok' END AS status,
       coalesce(l.n_lines, 0)::BIGINT AS n_lines
FROM ({_EXPECTED_SQL}) e LEFT JOIN ({_LANDED_SQL}) l ON e.ticker = l.ticker
"""
RETRY_WORKLIST_SQL = f"""
SELECT ticker FROM ({INGEST_AUDIT_SQL}) WHERE status = 'missing'
"""


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed status per expected ticker, with the ok, missing and total tally logged."""
    audit = ingest.ingest_audit(expected_tickers(spark, data_dir), lines(spark, data_dir))
    tally = ingest.audit_tally(audit).first()
    log.info("ingest audit: %s ok, %s missing, %s expected", tally["ok"], tally["missing"], tally["total"])
    return audit


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers still to fetch, written as a text list for the next download."""
    work = ingest.retry_worklist(expected_tickers(spark, data_dir), lines(spark, data_dir))
    path = output_path(work_dir(spark, "retry_worklist"), "retry.txt")
    write_text_lines(work, "ticker", path)
    return work


def ticker_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history measures per landed ticker; the ``ticker,n_rows`` summary goes to CSV."""
    report = ingest.ticker_quality_report(lines(spark, data_dir))
    path = output_path(work_dir(spark, "ticker_quality_report"), "ticker_summary.csv")
    write_csv_report(ingest.ticker_summary(report), path, ["ticker"])
    return report


RESTATEMENT_REPORT_SQL = f"""
SELECT ticker, published_date, count(*)::BIGINT AS n_lines,
       (count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_closes,
       min(first_close) AS first_close, min(final_close) AS final_close
FROM (
    SELECT ticker, published_date, close,
           first_value(close) OVER w AS first_close, last_value(close) OVER w AS final_close
    FROM ({VALID_LINES_SQL})
    WINDOW w AS (PARTITION BY ticker, published_date ORDER BY line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
GROUP BY ticker, published_date
HAVING n_closes >= 2
"""


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.restatement_report(lines(spark, data_dir))


LATE_LINES_SQL = f"""
SELECT line_id, ticker, published_date, prior_max_date, landed_at FROM (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, published_date ORDER BY line_id) AS _nth,
           max(published_date) OVER (PARTITION BY ticker ORDER BY line_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
    FROM ({VALID_LINES_SQL})
)
WHERE _nth = 1 AND published_date < prior_max_date
"""


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_lines(lines(spark, data_dir))


LANDING_FRESHNESS_SQL = f"""
SELECT ticker, max(landed_at) AS last_landed_at, count(DISTINCT landed_at)::BIGINT AS n_fetches,
       count(*)::BIGINT AS n_lines, max(published_date) AS last_date,
       (CAST(max(landed_at) AS DATE) - max(published_date))::INT AS lag_days
FROM ({LANDED_LINES_SQL})
GROUP BY ticker
"""


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.landing_freshness(lines(spark, data_dir))
