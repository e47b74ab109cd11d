"""Jobs over the daily panel: build it, profile it, derive indicators and features.

Each job takes a Spark session and the folder holding the landed tables and
returns its result as a DataFrame.  Jobs that produce files write them under
the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotepanel.operators import explore, indicators
from quotepanel.operators.drift import feature_drift as drift_of
from quotepanel.operators.features import DEFAULT_CUTOFF, feature_caps, features_and_caps
from quotepanel.operators.features import build_features as features_of
from quotepanel.operators.panel import (
    line_counts,
    panel_counted,
    panel_from_lines,
    panel_summary,
    quarantine,
    write_panel,
)
from quotepanel.plans.common import (
    CLOSE,
    FULL_PANEL_SQL,
    MIN_ROWS,
    NO_PRICES,
    PANEL_SQL,
    VALID_LINES_SQL,
    features,
    lines,
    log,
    output_path,
    panel,
    stored_panel,
    summary,
)
from quotepanel.operators.repair import repair_closes
from quotepanel.operators.similarity import closest_peers
from quotepanel.session import materialize, work_dir
from quotepanel.sources.csv_landing import read_price_csvs
from quotepanel.sources.landing import tag_lines, valid_lines


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the qualified panel, quarantine bad dates, write both, report the panel."""
    return panel_of_lines(spark, lines(spark, data_dir), summary(spark, data_dir), "build_panel")


def build_panel_from_csv(spark: SparkSession, csv_folder: str, ticker_summary: DataFrame) -> DataFrame:
    """The panel of a folder of per-company CSV files, one file for each ticker."""
    return panel_of_lines(spark, read_price_csvs(spark, csv_folder), ticker_summary, "build_panel_from_csv")


def panel_of_lines(spark: SparkSession, raw: DataFrame, ticker_summary: DataFrame, job: str) -> DataFrame:
    root = work_dir(spark, job)
    panel_path, quarantine_path = output_path(root, "panel"), output_path(root, "quarantine")
    quarantine(raw, ticker_summary, MIN_ROWS).write.mode("overwrite").parquet(quarantine_path)
    write_panel(panel_from_lines(raw, ticker_summary, MIN_ROWS), panel_path)
    written = spark.read.parquet(panel_path)
    log.info("panel written to %s: %s", panel_path, panel_summary(written))
    return written


def build_panel_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel qualifying tickers by their own raw line counts."""
    root = work_dir(spark, "build_panel_counted")
    panel_path, quarantine_path = output_path(root, "panel"), output_path(root, "quarantine")
    raw = lines(spark, data_dir)
    quarantine(raw, line_counts(raw), MIN_ROWS).write.mode("overwrite").parquet(quarantine_path)
    write_panel(panel_counted(raw, MIN_ROWS), panel_path)
    written = spark.read.parquet(panel_path)
    log.info("counted panel written to %s: %s", panel_path, panel_summary(written))
    return written


REPAIRED_PANEL_SQL = f"""
WITH judged AS (
    SELECT *, coalesce(close > 0 AND (level IS NULL OR (close <= 5 * level AND close >= level / 5)), false) AS sound
    FROM (SELECT *, median(CASE WHEN close > 0 THEN close END) OVER (
              PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
          ) AS level FROM ({PANEL_SQL}))
), others AS (
    SELECT l.*, row_number() OVER (PARTITION BY l.ticker, l.published_date ORDER BY l.line_id DESC) AS nth
    FROM ({VALID_LINES_SQL}) l JOIN judged j ON l.ticker = j.ticker AND l.published_date = j.published_date
    WHERE NOT sound AND l.close > 0 AND (level IS NULL OR (l.close <= 5 * level AND l.close >= level / 5))
)
SELECT ticker, published_date, open, high, low, close, volume, 'kept' AS repair FROM judged WHERE sound
UNION ALL
SELECT ticker, published_date, open, high, low, close, volume, 'replaced' FROM others WHERE nth = 1
UNION ALL
SELECT ticker, published_date, open, high, low, NULL, volume, 'missing' FROM judged
WHERE NOT sound AND (ticker, published_date) NOT IN (SELECT (ticker, published_date) FROM others)
"""


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with impossible closes replaced from other lines of their day, written and read back."""
    valid = valid_lines(tag_lines(lines(spark, data_dir)))
    path = output_path(work_dir(spark, "repaired_panel"), "panel")
    write_panel(repair_closes(panel(spark, data_dir), valid), path)
    return spark.read.parquet(path)


HISTORY_LENGTH_SQL = f"""
SELECT ticker, count(*)::BIGINT AS n_rows FROM ({PANEL_SQL}) GROUP BY ticker
"""


def history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.history_length(panel(spark, data_dir, columns=NO_PRICES))


PANEL_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT ticker)::BIGINT AS n_tickers,
       min(published_date) AS first_date, max(published_date) AS last_date
FROM ({PANEL_SQL})
"""


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.panel_profile(panel(spark, data_dir, columns=NO_PRICES))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_panel_profile(panel(spark, data_dir, columns=NO_PRICES))


HISTORY_LENGTH_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS count, avg(n_rows) AS mean, stddev_samp(n_rows) AS std, min(n_rows)::BIGINT AS min,
       quantile_cont(n_rows, 0.25) AS q25, quantile_cont(n_rows, 0.5) AS q50,
       quantile_cont(n_rows, 0.75) AS q75, max(n_rows)::BIGINT AS max
FROM ({HISTORY_LENGTH_SQL})
"""


def history_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.history_length_summary(panel(spark, data_dir, columns=NO_PRICES))


def approx_history_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_history_quartiles(panel(spark, data_dir, columns=NO_PRICES))


LISTINGS_PER_YEAR_SQL = f"""
SELECT year(first_date)::INT AS year, count(*)::BIGINT AS n_tickers
FROM (SELECT ticker, min(published_date) AS first_date FROM ({PANEL_SQL}) GROUP BY ticker)
GROUP BY 1
"""


def listings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.listings_per_year(panel(spark, data_dir, columns=NO_PRICES))


def history_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.history_length_histogram(panel(spark, data_dir, columns=NO_PRICES), bins=30)


PRICE_HISTORY_SQL = f"""
SELECT ticker, published_date, close FROM ({PANEL_SQL}) WHERE ticker IN ('KXRB')
"""


def price_history(spark: SparkSession, data_dir: str, tickers=("KXRB",)) -> DataFrame:
    return explore.price_history(panel(spark, data_dir, columns=CLOSE), tickers)


DAILY_RETURNS_SQL = f"""
SELECT ticker, published_date, close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY published_date) AS prev_close FROM ({PANEL_SQL}))
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.daily_returns(panel(spark, data_dir, columns=CLOSE))


SIMILAR_COMPANIES_SQL = f"""
WITH moves AS (SELECT ticker, published_date, daily_return FROM ({DAILY_RETURNS_SQL}) WHERE abs(daily_return) <= 0.25),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, corr(a.daily_return, b.daily_return) AS correlation, count(*)::BIGINT AS n_days
    FROM moves a JOIN moves b ON a.published_date = b.published_date AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 250 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT * FROM (
    SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INT AS rank, peer,
           correlation, n_days FROM pairs)
WHERE rank <= 5
"""


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company the five whose daily returns correlate most with its own."""
    return closest_peers(daily_returns(spark, data_dir))


RETURN_LAGS_SQL = f"""
SELECT ticker, published_date, daily_return AS return_lag_0,
       lag(daily_return, 1) OVER w AS return_lag_1, lag(daily_return, 2) OVER w AS return_lag_2,
       lag(daily_return, 3) OVER w AS return_lag_3, lag(daily_return, 5) OVER w AS return_lag_5
FROM ({DAILY_RETURNS_SQL})
WINDOW w AS (PARTITION BY ticker ORDER BY published_date)
"""


def return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.return_lags(panel(spark, data_dir, columns=CLOSE))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rsi(panel(spark, data_dir, columns=CLOSE))


ROLLING_VOLATILITY_SQL = f"""
SELECT ticker, published_date,
       CASE WHEN count(r) OVER w5 = 5 THEN stddev_samp(r) OVER w5 END AS volatility_5,
       CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS volatility_10,
       CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 END AS volatility_20
FROM (SELECT ticker, published_date, daily_return AS r FROM ({DAILY_RETURNS_SQL}))
WINDOW w5 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rolling_volatility(panel(spark, data_dir, columns=CLOSE))


RELATIVE_VOLUME_SQL = f"""
SELECT ticker, published_date,
       CASE WHEN count(volume) OVER w5 = 5 AND avg(volume) OVER w5 <> 0 THEN volume / avg(volume) OVER w5 END
           AS relative_volume_5,
       CASE WHEN count(volume) OVER w10 = 10 AND avg(volume) OVER w10 <> 0 THEN volume / avg(volume) OVER w10 END
           AS relative_volume_10,
       CASE WHEN count(volume) OVER w20 = 20 AND avg(volume) OVER w20 <> 0 THEN volume / avg(volume) OVER w20 END
           AS relative_volume
FROM ({PANEL_SQL})
WINDOW w5 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.relative_volume(panel(spark, data_dir, columns=("volume",)))


TODAY_DIRECTION_SQL = f"""
SELECT ticker, published_date,
       CASE WHEN prev_close IS NULL OR close IS NULL THEN NULL WHEN close > prev_close THEN 1 ELSE 0 END
           AS today_direction
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY published_date) AS prev_close FROM ({PANEL_SQL}))
"""


def today_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.today_direction(panel(spark, data_dir, columns=CLOSE))


NEXT_DAY_TARGET_SQL = f"""
SELECT ticker, published_date,
       CAST(lead(close) OVER (PARTITION BY ticker ORDER BY published_date) > close AS INT) AS target_up
FROM ({PANEL_SQL})
"""


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.next_day_target(panel(spark, data_dir, columns=CLOSE))


CORPORATE_ACTION_FLAGS_SQL = f"""
SELECT ticker, published_date, daily_return, coalesce(abs(daily_return) > 0.25, false) AS is_corporate_action
FROM ({DAILY_RETURNS_SQL})
"""


def corporate_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.corporate_action_flags(panel(spark, data_dir, columns=CLOSE), threshold=0.25)


EXTREME_MOVES_SQL = f"""
SELECT ticker, published_date, close, daily_return FROM ({DAILY_RETURNS_SQL})
WHERE abs(daily_return) > 0.25
"""


def extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.extreme_moves(panel(spark, data_dir, columns=CLOSE), threshold=0.25)


EXTREME_MOVE_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE abs(daily_return) > 0.25)::BIGINT AS n_extreme, count(*)::BIGINT AS n_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE abs(daily_return) > 0.25) / count(*) END AS pct
FROM ({DAILY_RETURNS_SQL})
"""


def extreme_move_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.extreme_move_share(panel(spark, data_dir, columns=CLOSE), threshold=0.25)


TOP_EXTREME_MOVES_SQL = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY daily_return DESC, ticker, published_date)::INT AS rank,
           ticker, published_date, close, daily_return
    FROM ({EXTREME_MOVES_SQL})
)
WHERE rank <= 10
"""


def top_extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_extreme_moves(panel(spark, data_dir, columns=CLOSE), threshold=0.25, k=10)


def feature_caps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_caps(stored_panel(spark, data_dir), DEFAULT_CUTOFF)


def approx_feature_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    from quotepanel.operators.features import approx_feature_caps as approx

    return approx(stored_panel(spark, data_dir), DEFAULT_CUTOFF)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, write it as Parquet and return what was written."""
    path = output_path(work_dir(spark, "build_features"), "features")
    features_of(stored_panel(spark, data_dir), DEFAULT_CUTOFF).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.feature_histograms(features(spark, data_dir), bins=50)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_balance(features_of(stored_panel(spark, data_dir)))


def time_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.time_split_counts(features_of(stored_panel(spark, data_dir)), DEFAULT_CUTOFF)


MOMENTUM_ACCURACY_BY_TICKER_SQL = f"""
SELECT ticker, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN today_direction = target_up THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (
    SELECT ticker, published_date,
           CASE WHEN lag(close) OVER w IS NULL OR close IS NULL THEN NULL
                WHEN close > lag(close) OVER w THEN 1 ELSE 0 END AS today_direction,
           CAST(lead(close) OVER w > close AS INT) AS target_up
    FROM ({FULL_PANEL_SQL})
    WHERE ticker IN (SELECT ticker FROM ({FULL_PANEL_SQL}) GROUP BY ticker HAVING count(*) >= {MIN_ROWS})
    WINDOW w AS (PARTITION BY ticker ORDER BY published_date)
)
WHERE published_date >= DATE '{DEFAULT_CUTOFF}' AND today_direction IS NOT NULL AND target_up IS NOT NULL
GROUP BY ticker
HAVING count(*) >= 100
"""


def momentum_accuracy_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    full = panel(spark, data_dir, qualify=False, columns=CLOSE)
    return explore.momentum_accuracy_by_ticker(full, MIN_ROWS, DEFAULT_CUTOFF, 100)


ADJUSTED_PANEL_SQL = f"""
SELECT ticker, published_date, open * f AS open, high * f AS high, low * f AS low, close * f AS close, volume,
       f AS adjustment_factor
FROM (
    SELECT *, coalesce(product(CASE WHEN abs(r) > 0.25 AND r > -1 THEN 1 + r ELSE 1 END) OVER (
        PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS f
    FROM (SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
          FROM ({PANEL_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY published_date))
)
"""


def adjusted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.adjusted_panel(panel(spark, data_dir))


PANEL_GAP_REPORT_SQL = f"""
WITH days AS (SELECT DISTINCT ticker, published_date FROM ({PANEL_SQL})),
calendar AS (SELECT published_date, row_number() OVER (ORDER BY published_date) AS day
             FROM (SELECT DISTINCT published_date FROM days)),
missing AS (
    SELECT s.ticker, c.published_date, c.day - row_number() OVER (PARTITION BY s.ticker ORDER BY c.day) AS run
    FROM (SELECT ticker, min(published_date) AS a, max(published_date) AS b FROM days GROUP BY ticker) s
    JOIN calendar c ON c.published_date BETWEEN s.a AND s.b
    ANTI JOIN days d ON d.ticker = s.ticker AND d.published_date = c.published_date)
SELECT ticker, min(published_date) AS first_missing, max(published_date) AS last_missing, count(*)::BIGINT AS n_missing
FROM missing GROUP BY ticker, run
"""


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.panel_gaps(materialize(panel(spark, data_dir, columns=NO_PRICES)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feature percentiles of the holdout against those of the training rows."""
    return drift_of(*features_and_caps(stored_panel(spark, data_dir)))
