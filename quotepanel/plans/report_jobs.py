"""Jobs over stored metrics reports of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.operators import reports
from quotepanel.plans.common import log
from quotepanel.sources.tables import read_table


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metrics_table(model_runs(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.select_best_model(model_runs(spark, data_dir))


def metrics_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed metrics per entry; the number of inconsistent entries is logged."""
    checked = reports.metrics_recheck(model_runs(spark, data_dir))
    bad = checked.agg(F.count_if(~F.col("consistent")).alias("n")).first()["n"]
    log.info("metrics recheck: %s inconsistent entries", bad)
    return checked
