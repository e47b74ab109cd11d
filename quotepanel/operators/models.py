"""Baselines, scaling, class weights and the two classifiers.

Rows before the cutoff with a known label train; labelled rows from the
cutoff on are the holdout.  Fitted statistics (means, deviations, class
counts) are a handful of numbers collected once; all row work stays on the
cluster.  Each model is one ``PipelineModel`` holding its own preprocessing,
so a saved model is loaded and applied as one unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.operators.features import DEFAULT_CUTOFF, as_date
from quotepanel.operators.forest import grow_forest
from quotepanel.schemas import FEATURE_COLUMNS, KEY

LABEL = "target_up"
SCALED_PREFIX = "z_"


def train_rows(features: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return features.where((F.col("published_date") < F.lit(as_date(cutoff))) & F.col(LABEL).isNotNull())


def test_rows(features: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return features.where((F.col("published_date") >= F.lit(as_date(cutoff))) & F.col(LABEL).isNotNull())


def label_counts(train: DataFrame) -> dict[int, int]:
    """Training rows per label; at most two small rows reach the driver."""
    return {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}


def majority_label(train: DataFrame) -> int | None:
    """The most frequent training label; a tie goes to 0; None without training rows."""
    counts = label_counts(train)
    if not counts:
        return None
    return min(counts, key=lambda k: (-counts[k], k))


def majority_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    label = majority_label(train)
    return test.select(*KEY, F.col(LABEL).cast("int").alias(LABEL), F.lit(label).cast("int").alias("predicted_up"))


def momentum_baseline(test: DataFrame) -> DataFrame:
    return test.select(*KEY, F.col(LABEL).cast("int").alias(LABEL),
                       F.col("today_direction").cast("int").alias("predicted_up"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` per class present in training rows."""
    counts = label_counts(train)
    n, k = sum(counts.values()), len(counts)
    rows = [(int(c), int(counts[c]), n / (k * counts[c])) for c in sorted(counts)]
    return train.sparkSession.createDataFrame(rows, f"{LABEL} int, n long, weight double")


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    return {c: sum(counts.values()) / (len(counts) * counts[c]) for c in sorted(counts)}


def weight_col(counts: dict[int, int]):
    out = F.lit(None).cast("double")
    for c, weight in balanced_weights(counts).items():
        out = F.when(F.col(LABEL) == c, F.lit(weight)).otherwise(out)
    return out


def with_weights(train: DataFrame, counts: dict[int, int] | None = None) -> DataFrame:
    counts = counts if counts is not None else label_counts(train)
    return train.withColumn("weight", weight_col(counts))


@dataclass
class Scaling:
    """Training means and population deviations (a zero deviation scales by 1)."""

    columns: list[str]
    means: list[float]
    scales: list[float]

    def stage(self) -> SQLTransformer:
        """A pipeline stage that replaces each feature by its standard score."""
        exprs = []
        for c, m, s in zip(self.columns, self.means, self.scales, strict=True):
            exprs.append(f"(`{c}` - ({m!r})) / ({s!r}) AS `{SCALED_PREFIX}{c}`")
        return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")

    @property
    def scaled_columns(self) -> list[str]:
        return [f"{SCALED_PREFIX}{c}" for c in self.columns]


def fit_scaling(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Scaling:
    cols = list(columns)
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    scales = []
    for i in range(len(cols)):
        s = row[f"s{i}"]
        scales.append(float(s) if s is not None and s > 0 else 1.0)
    return Scaling(cols, means, scales)


def standardize(features: DataFrame, scaling: Scaling) -> DataFrame:
    out = scaling.stage().transform(features)
    return out.select(*KEY, *[F.col(z).alias(c) for z, c in zip(scaling.scaled_columns, scaling.columns, strict=True)])


def logistic_pipeline(scaling: Scaling, n_weight: float, c: float = 1.0, max_iter: int = 1000,
                      tol: float = 1e-10) -> Pipeline:
    """Scale, assemble, then L2-penalised logistic regression.

    MLlib minimises ``sum(w * loss) / sum(w) + regParam / 2 * |b|^2``; with
    ``regParam = 1 / (C * sum(w))`` that is the ``0.5 * |b|^2 + C * sum(w * loss)``
    objective divided by a constant, so both share one optimum.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol=LABEL, weightCol="weight", regParam=1.0 / (c * n_weight),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        family="binomial",
    )
    assembler = VectorAssembler(inputCols=scaling.scaled_columns, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[scaling.stage(), assembler, lr])


@dataclass
class Fitted:
    scaling: Scaling
    logistic: PipelineModel
    forest: PipelineModel
    weights: dict[int, int]


def fit_models(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, n_trees: int = 300,
               max_depth: int = 8, min_leaf: int = 20, seed: int = 42, fit_forest: bool = True,
               fit_logistic: bool = True) -> Fitted:
    """Fit both models on the same weighted training rows.

    Neither needs the rows in any order: the logistic optimum is unique, and
    the forest draws each row by its key.
    """
    counts = label_counts(train)
    n_weight = float(sum(counts.values()))
    scaling = fit_scaling(train, columns)
    logistic = logistic_pipeline(scaling, n_weight).fit(with_weights(train, counts)) if fit_logistic else None
    forest = PipelineModel([grow_forest(train, LABEL, columns, balanced_weights(counts), n_trees, max_depth, min_leaf,
                                        seed)]) if fit_forest else None
    return Fitted(scaling, logistic, forest, counts)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Probability of up and the direction it implies (up when above 0.5)."""
    out = model.transform(df)
    proba = vector_to_array("probability")[1]
    return out.select(*KEY, *keep, proba.alias("predicted_proba")).withColumn(
        "predicted_up", (F.col("predicted_proba") > F.lit(0.5)).cast("int"))


def logistic_coefficients(model: PipelineModel, columns: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    return [*zip(list(columns), [float(x) for x in coef], strict=True), ("intercept", float(lr.intercept))]


def feature_importances(model: PipelineModel, columns: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray().tolist()
    pairs = [(c, float(v)) for c, v in zip(list(columns), imp, strict=True)]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def latest_rows(features: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Each ticker's row with the largest date (a grouped max, no full sort)."""
    df = features if tickers is None else features.where(F.col("ticker").isin(list(tickers)))
    last = df.groupBy("ticker").agg(F.max("published_date").alias("published_date"))
    return df.join(last, KEY, "left_semi")


def latest_prediction(model: PipelineModel, features: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    scored = score(model, latest_rows(features, tickers))
    return scored.select(
        *KEY, "predicted_up", "predicted_proba",
        F.greatest(F.col("predicted_proba"), F.lit(1.0) - F.col("predicted_proba")).alias("confidence"),
    ).orderBy("ticker")
