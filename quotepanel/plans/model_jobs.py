"""Jobs that train, compare, store and apply the direction models.

Training rows are feature rows dated before the cutoff with a known label;
labelled rows from the cutoff on are the holdout.  Every job builds its
feature rows from the landed tables it is given.  ``train_and_compare`` fits
both classifiers, keeps the one with the higher holdout AUC (the forest wins
ties) and stores it, with its scaling, in a folder of its own, which it
publishes last; the scoring jobs load the newest published model.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotepanel.functions.windows import by_ticker
from quotepanel.operators import evaluation as ev
from quotepanel.operators import models as m
from quotepanel.operators.features import DEFAULT_CUTOFF, build_features
from quotepanel.plans.common import features, log, output_path, stored_panel
from quotepanel.schemas import FEATURE_COLUMNS, KEY, MODEL_ORDER
from quotepanel.session import materialize, path_exists, work_dir
from quotepanel.sources.sinks import write_csv_report, write_metrics_report
from quotepanel.sources.tables import read_table
from quotepanel.streaming.keyed_table import KeyedTable
from quotepanel.streaming.tables import FORECAST_SCHEMA

MODEL = ["model"]
MIN_TICKER_ROWS = 100
#: Below a model home: one small file for each complete run, so a run counts as soon as its file is there.
PUBLISHED = "published"
PUBLICATION = "run string, published_at timestamp, chosen_model string, train_rows long, test_rows long"
FOREST = dict(n_trees=300, max_depth=8, min_leaf=20, seed=42)


def split(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The feature table of the landed lines with its training and holdout rows."""
    feats = features(spark, data_dir, cutoff)
    return feats, m.train_rows(feats, cutoff), m.test_rows(feats, cutoff)


def model_home(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> str:
    """Where the training runs of one data folder, cutoff and forest setting are stored."""
    tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{cutoff}|{sorted(FOREST.items())}".encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark, "models", fresh=False), tag)


def published_run(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> str | None:
    """Folder of the newest complete training run, if there is one."""
    listing = os.path.join(model_home(spark, data_dir, cutoff), PUBLISHED)
    if not path_exists(spark, listing):
        return None
    newest = spark.read.schema(PUBLICATION).json(listing).orderBy(F.desc("published_at"), F.desc("run")).first()
    return newest["run"] if newest else None


def stored_model(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, feats: DataFrame | None = None) -> PipelineModel:
    """The newest published chosen model; without one, a training run comes first.

    ``feats`` is the feature table, for a job that has built it already.
    """
    if published_run(spark, data_dir, cutoff) is None:
        train_and_compare(spark, data_dir, cutoff, feats)
    return m.load_model(os.path.join(published_run(spark, data_dir, cutoff), "chosen"))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, test = split(spark, data_dir)
    return m.majority_baseline(train, test)


def momentum_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, test = split(spark, data_dir)
    return m.momentum_baseline(test)


def baseline_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    return m.majority_baseline(train, test).withColumn("model", F.lit("majority")).unionByName(
        m.momentum_baseline(test).withColumn("model", F.lit("momentum")))


def metrics_rows(scored: DataFrame) -> DataFrame:
    """Counts and class-1 metrics per ``model``, with its report position."""
    counts = ev.confusion_counts(scored, MODEL)
    return counts.select("model", ev.model_position(F.col("model")).cast("int").alias("position"),
                         "tn", "fp", "fn", "tp", *ev.metric_cols())


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, test = split(spark, data_dir)
    return metrics_rows(baseline_scores(train, test)).orderBy("position").drop("position")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, train, _ = split(spark, data_dir)
    return m.standardize(feats, m.fit_scaling(train))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _ = split(spark, data_dir)
    return m.class_weights(train)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced, L2-penalised logistic model, then the intercept."""
    _, train, _ = split(spark, data_dir)
    model = m.fit_models(train, FEATURE_COLUMNS, fit_forest=False).logistic
    return spark.createDataFrame(m.logistic_coefficients(model), "term string, coefficient double")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's holdout scores."""
    _, train, test = split(spark, data_dir)
    model = m.fit_models(train, FEATURE_COLUMNS, fit_logistic=False, **FOREST).forest
    return m.score(model, test, keep=["target_up"]).select(*KEY, "target_up", "predicted_up", "predicted_proba")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _ = split(spark, data_dir)
    model = m.fit_models(train, FEATURE_COLUMNS, fit_logistic=False, **FOREST).forest
    return spark.createDataFrame(m.feature_importances(model), "feature string, importance double")


def fit_and_measure(train: DataFrame, test: DataFrame) -> tuple[m.Fitted, DataFrame]:
    """Fit both classifiers on ``train``; the metrics of all four models on ``test``, a row for each."""
    fitted = m.fit_models(train, FEATURE_COLUMNS, **FOREST)
    scored_models = materialize(
        m.score(fitted.logistic, test, keep=["target_up"]).withColumn("model", F.lit("logistic"))
        .unionByName(m.score(fitted.forest, test, keep=["target_up"]).withColumn("model", F.lit("forest"))))
    auc = ev.score_auc(scored_models, MODEL).select("model", "roc_auc")
    baselines = baseline_scores(train, test).withColumn("predicted_proba", F.lit(None).cast("double"))
    every = baselines.unionByName(scored_models.select(*baselines.columns))
    return fitted, materialize(metrics_rows(every).join(auc, "model", "left"))


def train_and_compare(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, feats: DataFrame | None = None) -> DataFrame:
    """Fit, score and compare the four models; store the report and the chosen model."""
    feats = features(spark, data_dir, cutoff) if feats is None else feats
    train, test = m.train_rows(feats, cutoff), materialize(m.test_rows(feats, cutoff))
    n_train, n_test = train.count(), test.count()
    log.info("train rows: %s, test rows: %s", n_train, n_test)

    fitted, results = fit_and_measure(train, test)
    aucs = {r["model"]: r["roc_auc"] for r in results.collect()}
    lo, fo = aucs.get("logistic"), aucs.get("forest")
    if fo is not None and (lo is None or fo >= lo):
        chosen = "forest"
    elif lo is not None:
        chosen = "logistic"
    else:
        chosen = "forest"
    results = results.withColumn("chosen", F.col("model") == F.lit(chosen)).orderBy("position")
    results = materialize(results)

    home = model_home(spark, data_dir, cutoff)
    run = os.path.join(home, uuid.uuid4().hex)
    write_metrics_report(results, chosen, os.path.join(run, "metrics"))
    m.save_model(fitted.forest if chosen == "forest" else fitted.logistic, os.path.join(run, "chosen"))
    importances = spark.createDataFrame(m.feature_importances(fitted.forest), "feature string, importance double")
    write_csv_report(importances, os.path.join(run, "forest_importances"), [F.desc("importance"), "feature"])
    done = spark.createDataFrame([(run, datetime.now(timezone.utc), chosen, n_train, n_test)], PUBLICATION)
    done.coalesce(1).write.mode("append").json(os.path.join(home, PUBLISHED))
    log.info("chosen model: %s (stored under %s)", chosen, run)
    return results.select("model", "position", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
                          "roc_auc", "chosen")


def measured(train: DataFrame, test: DataFrame) -> DataFrame | None:
    """Row counts and metrics of all four models; None without test rows or with only one class to learn."""
    labels, tested = m.label_counts(train), m.label_counts(test)
    if len(labels) < 2 or not tested:
        return None
    return fit_and_measure(train, test)[1].select(
        "model", F.lit(sum(labels.values())).cast("long").alias("n_train"),
        F.lit(sum(tested.values())).cast("long").alias("n_test"), F.lit(tested.get(1, 0)).cast("long").alias("n_up"),
        "accuracy", "precision", "recall", "f1", "roc_auc")


MEASURED = ("model string, n_train long, n_test long, n_up long, accuracy double, precision double, recall double, "
            "f1 double, roc_auc double")


def walk_forward_comparison(spark: SparkSession, data_dir: str, years: Sequence[int] = range(2022, 2027)) -> DataFrame:
    """The four models on each of ``years``, learned from the days before it.

    An edge over the baselines that holds in every year is no luck of one
    split.  Features are built anew for each year, since their caps may only
    know earlier days.  A year that can't be measured has no rows.
    """
    closes = stored_panel(spark, data_dir)
    results = spark.createDataFrame([], f"test_year int, {MEASURED}")
    for year in years:
        start = f"{year}-01-01"
        feats = build_features(closes, start)
        found = measured(m.train_rows(feats, start), m.test_rows(feats, start).where(F.year("published_date") == year))
        if found is not None:
            results = results.unionByName(found.withColumn("test_year", F.lit(year)))
    return results.drop("n_up")


def horizon_comparison(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 5, 20),
                       cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The four models at forecasting whether the close is higher 1, 5 and 20 rows of its ticker later.

    Only the label and the momentum baseline, which looks back as far as the
    label looks ahead, depend on the horizon; the features don't.
    """
    closes = stored_panel(spark, data_dir)
    moves = closes.select(*KEY, *[column for h in horizons for column in (
        (F.lead("close", h).over(by_ticker()) > F.col("close")).cast("int").alias(f"up_{h}"),
        F.coalesce(F.col("close") > F.lag("close", h).over(by_ticker()), F.lit(False)).cast("int").alias(f"rose_{h}"))])
    feats = materialize(build_features(closes, cutoff).drop("target_up", "today_direction").join(moves, KEY))
    results = spark.createDataFrame([], f"horizon int, {MEASURED}")
    for h in horizons:
        rows = feats.withColumnsRenamed({f"up_{h}": "target_up", f"rose_{h}": "today_direction"})
        found = measured(m.train_rows(rows, cutoff), m.test_rows(rows, cutoff))
        if found is not None:
            results = results.unionByName(found.withColumn("horizon", F.lit(h)))
    return results


def scored_holdout(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Holdout rows scored by the stored chosen model, with error types."""
    feats, _, test = split(spark, data_dir, cutoff)
    model = stored_model(spark, data_dir, cutoff, feats)
    scored = m.score(model, test, keep=["target_up", "volatility_20"])
    return ev.label_errors(scored)


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker accuracy of the stored model, with the side reports written beside it."""
    scored = materialize(scored_holdout(spark, data_dir))
    root = work_dir(spark, "error_report")
    per = materialize(ev.accuracy_by_ticker(scored, (), MIN_TICKER_ROWS))
    write_csv_report(per, output_path(root, "error_by_ticker"), [F.desc("accuracy"), "ticker"])
    ev.error_breakdown(scored, ()).write.mode("overwrite").parquet(output_path(root, "error_breakdown"))
    ev.best_worst_tickers(per, (), k=10).write.mode("overwrite").parquet(output_path(root, "best_worst"))
    buckets = ev.volatility_buckets(scored, "volatility_20", ())
    ev.accuracy_by_bucket(buckets, ()).write.mode("overwrite").parquet(output_path(root, "by_volatility"))
    log.info("error report written to %s", root)
    return per


def rescore_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored chosen pipeline in a new session and score the holdout."""
    feats, _, test = split(spark, data_dir)
    stored_model(spark, data_dir, feats=feats)
    holdout, fresh = work_dir(spark, "rescore/holdout"), spark.newSession()
    test.write.parquet(holdout)
    return m.score(stored_model(fresh, data_dir), fresh.read.schema(test.schema).parquet(holdout)).select(
        *KEY, "predicted_up", "predicted_proba")


def backfilled_log(spark: SparkSession, data_dir: str) -> KeyedTable:
    """The stored copy of a data folder's forecast log; ``reason`` marks the forecasts added to it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    schema = T.StructType([*FORECAST_SCHEMA.fields, T.StructField("reason", T.StringType(), True)])
    return KeyedTable(spark, os.path.join(work_dir(spark, "forecast_backfill", fresh=False), tag), schema,
                      ["ticker", "as_of_date", "model_version", "forecast_id"], [], "ticker", period_by="as_of_date")


def forecast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every company and day that the log's period lacks, and add each to the stored log once.

    A day is lacking when it has features but no forecast, or only failed
    ones.  Forecasts added earlier count as present, so a repeated run adds
    nothing.  Returns all that was ever added.
    """
    log_copy = backfilled_log(spark, data_dir)
    log_copy.upsert(read_table(spark, data_dir, "forecast_log").withColumn("reason", F.lit(None).cast("string")))
    logged = log_copy.rows()
    period = logged.where("reason IS NULL").agg(F.min("as_of_date").alias("_first"), F.max("as_of_date").alias("_last"))
    days = logged.groupBy("ticker", F.col("as_of_date").alias("published_date")).agg(F.count("predicted_up").alias("_usable"))
    feats, _, _ = split(spark, data_dir)
    holes = (feats.crossJoin(F.broadcast(period)).where(F.col("published_date").between(F.col("_first"), F.col("_last")))
             .join(days, KEY, "left").where(F.coalesce("_usable", F.lit(0)) == 0)
             .withColumn("reason", F.when(F.col("_usable").isNull(), "absent").otherwise("failed")))
    model = stored_model(spark, data_dir, feats=feats)
    version = os.path.basename(published_run(spark, data_dir))
    log_copy.upsert(m.score(model, holes, keep=["reason"]).select(
        F.lit(None).cast("long").alias("forecast_id"), "ticker", F.col("published_date").alias("as_of_date"),
        F.lit(version).alias("model_version"), "predicted_up", "predicted_proba",
        F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("emitted_at"), "reason"))
    return log_copy.rows().where("reason IS NOT NULL").select(
        "ticker", "as_of_date", "reason", "predicted_up", "predicted_proba")


def latest_prediction(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    feats, _, _ = split(spark, data_dir)
    return m.latest_prediction(stored_model(spark, data_dir, feats=feats), feats, tickers)


__all__ = [
    "MODEL_ORDER",
    "balanced_class_weights",
    "baseline_metrics",
    "error_report",
    "fit_logistic",
    "fit_random_forest",
    "forecast_backfill",
    "forest_feature_importances",
    "horizon_comparison",
    "latest_prediction",
    "majority_baseline",
    "momentum_baseline",
    "rescore_saved_model",
    "standardize_features",
    "train_and_compare",
    "walk_forward_comparison",
]
