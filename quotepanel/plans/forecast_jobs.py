"""Jobs that check logged direction forecasts against realised outcomes.

Every job starts from the forecasts matched with their outcomes: the surviving emission of each
forecast joined with the full panel's next-day label and 20-row volatility.
The slices that follow are grouped aggregates by model version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotepanel.operators import evaluation as ev
from quotepanel.operators.forecasts import backtest
from quotepanel.operators.forecasts import forecast_outcomes as match_outcomes
from quotepanel.operators.point_in_time import point_in_time_features as features_then
from quotepanel.operators.resampling import accuracy_intervals
from quotepanel.plans.common import CLOSE, FULL_PANEL_SQL, lines, output_path, panel
from quotepanel.session import materialize, work_dir
from quotepanel.sources.landing import tag_lines, valid_lines
from quotepanel.sources.sinks import write_csv_report
from quotepanel.sources.tables import read_table

VERSION = ["model_version"]


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def outcomes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with their outcomes, checkpointed for reports that read them more than once."""
    return materialize(match_outcomes(forecast_log(spark, data_dir), panel(spark, data_dir, qualify=False, columns=CLOSE)))


FORECAST_OUTCOMES_SQL = f"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, as_of_date, model_version
                                     ORDER BY emitted_at DESC, forecast_id DESC) AS _rn
        FROM forecast_log)
    WHERE _rn = 1 AND predicted_up IS NOT NULL
), days AS (
    SELECT ticker, published_date,
           CAST(lead(close) OVER w > close AS INT) AS target_up,
           CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 END AS volatility_20
    FROM (SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
          FROM ({FULL_PANEL_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY published_date))
    WINDOW w AS (PARTITION BY ticker ORDER BY published_date),
           w20 AS (PARTITION BY ticker ORDER BY published_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT f.ticker, f.as_of_date, f.model_version, f.forecast_id, f.predicted_up, f.predicted_proba, d.target_up,
       CASE WHEN f.predicted_up = d.target_up THEN 'correct'
            WHEN f.predicted_up = 1 AND d.target_up = 0 THEN 'false_positive'
            ELSE 'false_negative' END AS error_type,
       d.volatility_20
FROM latest f JOIN days d ON f.ticker = d.ticker AND f.as_of_date = d.published_date
WHERE d.target_up IS NOT NULL
"""


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_outcomes(forecast_log(spark, data_dir), panel(spark, data_dir, qualify=False, columns=CLOSE))


FORECAST_ERROR_BREAKDOWN_SQL = f"""
SELECT model_version, error_type, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM ({FORECAST_OUTCOMES_SQL})
GROUP BY model_version, error_type
"""


def forecast_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_breakdown(outcomes_of(spark, data_dir), VERSION)


FORECAST_ACCURACY_BY_TICKER_SQL = f"""
SELECT model_version, ticker, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN predicted_up = target_up THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({FORECAST_OUTCOMES_SQL})
GROUP BY model_version, ticker
HAVING count(*) >= 100
"""


def accuracy_by_ticker(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    return ev.accuracy_by_ticker(forecast_outcomes(spark, data_dir), VERSION, min_rows)


def forecast_accuracy_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company accuracy, also exported as one headed CSV per model version."""
    per = materialize(accuracy_by_ticker(spark, data_dir))
    root = work_dir(spark, "forecast_accuracy_by_ticker")
    for (version,) in per.select("model_version").distinct().collect():
        rows = per.where(per.model_version == version).select("ticker", "n_rows", "accuracy")
        write_csv_report(rows, output_path(root, f"model_version={version}"),
                         [rows.accuracy.desc(), rows.ticker.asc()])
    return per


def forecast_accuracy_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_spread(accuracy_by_ticker(spark, data_dir), VERSION)


def forecast_best_worst_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_worst_tickers(accuracy_by_ticker(spark, data_dir), VERSION, k=10)


def forecast_volatility_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ev.volatility_buckets(outcomes_of(spark, data_dir), "volatility_20", VERSION)
    return b.select("ticker", "as_of_date", "model_version", "volatility_20", "volatility_bucket")


def forecast_accuracy_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_by_bucket(ev.volatility_buckets(outcomes_of(spark, data_dir), "volatility_20", VERSION),
                                 VERSION)


FORECAST_COUNTS_SQL = f"""
SELECT model_version,
       count(*) FILTER (WHERE target_up = 0 AND predicted_up = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE target_up = 0 AND predicted_up = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE target_up = 1 AND predicted_up = 0)::BIGINT AS fn,
       count(*) FILTER (WHERE target_up = 1 AND predicted_up = 1)::BIGINT AS tp
FROM ({FORECAST_OUTCOMES_SQL}) GROUP BY model_version
"""
FORECAST_CONFUSION_MATRIX_SQL = f"""
SELECT model_version, tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS confusion_matrix FROM ({FORECAST_COUNTS_SQL})
"""


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(forecast_outcomes(spark, data_dir), VERSION)


FORECAST_METRICS_SQL = f"""
SELECT model_version, n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM (
    SELECT model_version, (tn + fp + fn + tp)::BIGINT AS n,
           CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) ELSE 0.0 END AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
    FROM ({FORECAST_COUNTS_SQL}))
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(forecast_outcomes(spark, data_dir), VERSION)


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_auc(outcomes_of(spark, data_dir), VERSION)


def forecast_accuracy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_histogram(accuracy_by_ticker(spark, data_dir), VERSION, bins=25)


DAILY_FORECAST_ACCURACY_SQL = f"""
SELECT model_version, as_of_date, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE predicted_up = 1)::BIGINT AS n_predicted_up,
       count(*) FILTER (WHERE target_up = 1)::BIGINT AS n_actual_up,
       avg(CASE WHEN predicted_up = target_up THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({FORECAST_OUTCOMES_SQL})
GROUP BY model_version, as_of_date
"""


def daily_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_accuracy(forecast_outcomes(spark, data_dir), "as_of_date", VERSION)


FORECAST_BACKTEST_SQL = f"""
WITH daily AS (
    SELECT model_version, as_of_date, count(*)::BIGINT AS n_rows,
           count(*) FILTER (WHERE predicted_up = 1)::BIGINT AS n_held, avg(next_return) AS market_return,
           coalesce(avg(next_return) FILTER (WHERE predicted_up = 1), 0.0) AS strategy_return
    FROM ({FORECAST_OUTCOMES_SQL}) JOIN (
        SELECT ticker, published_date AS as_of_date,
               CASE WHEN close <> 0 THEN lead(close) OVER (PARTITION BY ticker ORDER BY published_date) / close - 1
               END AS next_return
        FROM ({FULL_PANEL_SQL})) USING (ticker, as_of_date)
    WHERE abs(next_return) <= 0.25
    GROUP BY model_version, as_of_date)
SELECT *, product(1 + market_return) OVER w AS market_growth, product(1 + strategy_return) OVER w AS strategy_growth
FROM daily WINDOW w AS (PARTITION BY model_version ORDER BY as_of_date)
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and compounded returns of following each model version's forecasts."""
    prices = panel(spark, data_dir, qualify=False, columns=CLOSE)
    return backtest(match_outcomes(forecast_log(spark, data_dir), prices, next_return=True))


FORECAST_CALIBRATION_SQL = f"""
SELECT model_version, decile, count(*)::BIGINT AS n_rows, min(predicted_proba) AS min_proba,
       max(predicted_proba) AS max_proba, avg(predicted_proba) AS mean_proba, avg(target_up) AS up_share
FROM (
    SELECT *, (1 + (10 * (rank() OVER (PARTITION BY model_version ORDER BY predicted_proba) - 1))
               // count(*) OVER (PARTITION BY model_version))::INT AS decile
    FROM ({FORECAST_OUTCOMES_SQL}) WHERE predicted_proba IS NOT NULL AND NOT isnan(predicted_proba))
GROUP BY model_version, decile
"""


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = panel(spark, data_dir, qualify=False, columns=CLOSE)
    return ev.calibration(match_outcomes(forecast_log(spark, data_dir), prices), VERSION)


def forecast_skill_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which companies are easier or harder to forecast than chance explains."""
    return ev.skill_test(accuracy_by_ticker(spark, data_dir), VERSION)


def forecast_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model version's accuracy, edge and ROC area may be luck."""
    return accuracy_intervals(outcomes_of(spark, data_dir), VERSION)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features each logged forecast could have seen, and whether they were revised since."""
    return features_then(forecast_log(spark, data_dir), valid_lines(tag_lines(lines(spark, data_dir))))
