"""The training job: cleaned table to a tuned, evaluated and saved classifier.

1. label rows (1.0 for an exact ``FALSE POSITIVE``, else 0.0) and reject
   non-numeric, null or NaN features, naming them;
2. assemble every column but the key and label into a vector, in table order;
3. split by a hash of the key: test rows have split value >= 0.9; among the
   training rows a second hash (seed 123456) puts 70% in the fit side and the
   rest in the validation side, so the split is the same on any layout;
4. standardise (mean 0, unit sample deviation; 0 where the deviation is 0),
   fitted on all rows as the original job does, or on the training or fit rows;
5. fit one L1 logistic model per penalty on the fit rows, score all of them on
   the validation rows in one pass and keep the first with the best exact
   area under the ROC curve; refit it on all training rows;
6. evaluate on the test rows (area, accuracy, confusion counts), save the
   assembler, scaler and classifier as one pipeline and check that the
   reloaded pipeline predicts identically.

The standardised table is persisted once and read by every optimiser
iteration of every fit; the fits of a grid share their passes over it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.functions.expressions import FALSE_POSITIVE, binary_label, hash_split_value
from transitlab.operators.evaluation import area_under_roc
from transitlab.operators.features import assembler, feature_columns, fit_scaler, validate_features
from transitlab.operators.training import (
    LassoFit,
    coefficient_rows,
    fit_grid,
    fit_lasso_logistic,
    load_model,
    margins_of_models,
    n_nonzero,
    penalty_grid,
    pipeline_margin,
    save_model,
)
from transitlab.plans.catalogue import KEY, LABEL

SPLIT_SEED = 12345
TUNE_SEED = 123456
TEST_FROM = 0.9
TRAIN_RATIO = 0.7
SCALE_ON = ("all", "train", "fit")


@dataclass
class PreparedData:
    """Labelled rows with split values, raw feature columns and the assembled vector."""

    key: str
    features: list[str]
    base: DataFrame  # key, label, _u, _v, raw features
    assembled: DataFrame  # key, label, _u, _v, features (vector)
    test_from: float
    train_ratio: float

    def is_train(self) -> Column:
        return F.col("_u") < F.lit(self.test_from)

    def is_test(self) -> Column:
        return F.col("_u") >= F.lit(self.test_from)

    def is_fit(self) -> Column:
        return self.is_train() & (F.col("_v") < F.lit(self.train_ratio))

    def is_validation(self) -> Column:
        return self.is_train() & (F.col("_v") >= F.lit(self.train_ratio))

    def rows(self, side: str) -> Column:
        return {"all": F.lit(True), "train": self.is_train(), "fit": self.is_fit(), "test": self.is_test()}[side]


def prepare(
    df: DataFrame,
    key: str = KEY,
    label_col: str = LABEL,
    positive: str = FALSE_POSITIVE,
    split_seed: int = SPLIT_SEED,
    tune_seed: int = TUNE_SEED,
    test_from: float = TEST_FROM,
    train_ratio: float = TRAIN_RATIO,
) -> PreparedData:
    """Steps 1 to 3 (the validation in step 1 runs one aggregation job)."""
    features = feature_columns(df, [key, label_col])
    validate_features(df, features)
    base = df.select(
        col(key).alias(key),
        binary_label(label_col, positive).alias("label"),
        hash_split_value(key, split_seed).alias("_u"),
        hash_split_value(key, tune_seed).alias("_v"),
        *[col(c).alias(c) for c in features],
    )
    assembled = assembler(features).transform(base).select(key, "label", "_u", "_v", "features")
    return PreparedData(key, features, base, assembled, test_from, train_ratio)


def scale(data: PreparedData, scale_on: str = "all") -> tuple[StandardScalerModel, DataFrame]:
    """Fit the scaler on the chosen rows and return it with the persisted scaled table."""
    if scale_on not in SCALE_ON:
        raise ValueError(f"scale_on must be one of {SCALE_ON}, got {scale_on!r}")
    scaler = fit_scaler(data.assembled.filter(data.rows(scale_on)))
    scaled = scaler.transform(data.assembled).select(data.key, "label", "_u", "_v", "scaled")
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    scaled.count()
    return scaler, scaled


@dataclass
class Tuning:
    grid: list[float]
    models: list[LassoFit]
    aucs: list[float | None]
    best: int

    @property
    def reg_param(self) -> float:
        return self.grid[self.best]

    @property
    def validation_auc(self) -> float | None:
        return self.aucs[self.best]


def validation_aucs(validation: DataFrame, models: Sequence[LassoFit]) -> list[float | None]:
    """Exact validation area of every model, from one pass over the validation rows."""
    margins = margins_of_models(validation, "scaled", "label", models)
    rows = area_under_roc(margins, "margin", "label", group_cols=["model"]).collect()
    by_model = {r["model"]: r["auc"] for r in rows}
    return [by_model.get(i) for i in range(len(models))]


def first_best(values: Sequence[float | None]) -> int:
    """Index of the greatest value, the first one on ties; missing values lose."""
    best, best_value = 0, -math.inf
    for i, v in enumerate(values):
        if v is not None and not math.isnan(v) and v > best_value:
            best, best_value = i, v
    return best


def tune(data: PreparedData, scaled: DataFrame, reg_params: Sequence[float] | None = None, parallelism: int | None = None) -> Tuning:
    """Fit every penalty on the fit rows and pick the best by validation area."""
    grid = penalty_grid(reg_params)
    models = fit_grid(scaled.filter(data.is_fit()), grid, parallelism=parallelism)
    aucs = validation_aucs(scaled.filter(data.is_validation()), models)
    return Tuning(grid, models, aucs, first_best(aucs))


@dataclass
class TrainingRun:
    features: list[str]
    model: PipelineModel
    classifier: LogisticRegressionModel
    tuning: Tuning
    test_auc: float | None
    confusion: list[tuple[float, float, int]]
    model_path: str | None = None

    @property
    def reg_param(self) -> float:
        return float(self.classifier.getRegParam())

    @property
    def n_test(self) -> int:
        return sum(c for _, _, c in self.confusion)

    @property
    def test_accuracy(self) -> float | None:
        n = self.n_test
        return sum(c for y, p, c in self.confusion if y == p) / n if n else None

    def report_rows(self, with_log: bool = True) -> list[tuple[str, float | None]]:
        reg = self.reg_param
        rows: list[tuple[str, float | None]] = [("intercept", float(self.classifier.intercept)), ("reg_param", reg)]
        if with_log:
            rows.append(("log10_reg_param", math.log10(reg) if reg > 0 else None))
        rows += [
            ("validation_auc", self.tuning.validation_auc),
            ("test_auc", self.test_auc),
            ("test_accuracy", self.test_accuracy),
        ]
        rows += coefficient_rows(self.classifier, self.features)[1:]
        return rows

    def report(self, spark: SparkSession, with_log: bool = True) -> DataFrame:
        """One row per term: intercept, penalty, its log, areas, accuracy, ``coef:<feature>``."""
        return spark.createDataFrame(self.report_rows(with_log), "term string, value double")


def scoring_pipeline(data: PreparedData, scaler: StandardScalerModel, classifier: LogisticRegressionModel) -> PipelineModel:
    """Assembler, scaler and classifier as one model that scores raw feature columns."""
    return PipelineModel(stages=[assembler(data.features), scaler, classifier])


def score_pipeline(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the model's ``margin`` and ``prediction``."""
    out = model.transform(rows)
    return out.select(*[col(k).alias(k) for k in keep], pipeline_margin(out).alias("margin"), F.col("prediction"))


def evaluate(classifier: LogisticRegressionModel, scaled: DataFrame) -> tuple[float | None, list[tuple[float, float, int]]]:
    """The exact area and the rows per (label, prediction) of standardised rows, which are scored once."""
    scored = classifier.transform(scaled)
    scored = scored.select("label", pipeline_margin(scored).alias("margin"), "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = scored.groupBy("label", "prediction").count().collect()
        auc = area_under_roc(scored, "margin", "label").first()["auc"]
    finally:
        scored.unpersist()
    return auc, [(float(r["label"]), float(r["prediction"]), int(r["count"])) for r in counts]


def check_reload(model: PipelineModel, reloaded: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> None:
    """Fail unless both models give identical margins and predictions on ``rows`` (one job)."""
    first = score_pipeline(model, rows, list(rows.columns)).withColumnsRenamed({"margin": "_m1", "prediction": "_p1"})
    second = score_pipeline(reloaded, first, [*rows.columns, "_m1", "_p1"])
    diff = second.agg(
        F.sum(F.when(~F.col("_m1").eqNullSafe(F.col("margin")) | ~F.col("_p1").eqNullSafe(F.col("prediction")), 1).otherwise(0)).alias("d")
    ).first()["d"]
    if diff:
        raise RuntimeError(f"the reloaded model disagrees with the saved one on {diff} rows")


def train(
    df: DataFrame,
    key: str = KEY,
    label_col: str = LABEL,
    positive: str = FALSE_POSITIVE,
    reg_params: Sequence[float] | None = None,
    scale_on: str = "all",
    model_path: str | None = None,
    replace: bool = False,
    parallelism: int | None = None,
) -> TrainingRun:
    """The whole training job (steps 1 to 6); saves the model when ``model_path`` is given."""
    data = prepare(df, key, label_col, positive)
    scaler, scaled = scale(data, scale_on)
    try:
        tuning = tune(data, scaled, reg_params, parallelism)
        classifier = fit_lasso_logistic(scaled.filter(data.is_train()), tuning.reg_param)
        test_auc, confusion = evaluate(classifier, scaled.filter(data.is_test()))
    finally:
        scaled.unpersist()
    model = scoring_pipeline(data, scaler, classifier)
    test_rows = data.base.filter(data.is_test())
    run = TrainingRun(data.features, model, classifier, tuning, test_auc, sorted(confusion), model_path)
    if model_path:
        save_model(model, model_path, overwrite=replace)
        reloaded = load_model(model_path)
        check_reload(model, reloaded, test_rows.drop("_u", "_v"), [key])
    return run
