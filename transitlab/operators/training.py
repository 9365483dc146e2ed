"""L1-penalised logistic regression: fitting, grid search, reports and persistence.

A single fit is Spark MLlib's distributed optimiser (OWL-QN over gradient sums
aggregated across tasks); the fits of a grid share their passes over the rows.
Both minimise mean log-loss plus ``reg_param`` times the L1 norm of the weights;
the intercept is not penalised and features are expected to be standardised
already (``standardization=False``), so the weights are in standardised units.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The default penalty grid: 10^-6 to 10^0 in half decades (13 values).
DEFAULT_EXPONENTS = [-6.0, -5.5, -5.0, -4.5, -4.0, -3.5, -3.0, -2.5, -2.0, -1.5, -1.0, -0.5, 0.0]
DEFAULT_GRID = [10.0**e for e in DEFAULT_EXPONENTS]


def penalty_grid(reg_params: Sequence[float] | None = None) -> list[float]:
    """The caller's penalties in order, or the default grid when none are given.

    A negative penalty is an error; zero (no penalty) is allowed.
    """
    if not reg_params:
        return list(DEFAULT_GRID)
    grid = [float(r) for r in reg_params]
    bad = [r for r in grid if not r >= 0]
    if bad:
        raise ValueError(f"penalties must be at least 0, got {bad}")
    return grid


def lasso_logistic(
    reg_param: float,
    features: str = "scaled",
    label: str = "label",
    tol: float = 1e-5,
    max_iter: int = 300,
) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=float(reg_param),
        elasticNetParam=1.0,
        standardization=False,
        fitIntercept=True,
        tol=tol,
        maxIter=max_iter,
        family="binomial",
    )


def fit_lasso_logistic(
    df: DataFrame,
    reg_param: float,
    features: str = "scaled",
    label: str = "label",
    tol: float = 1e-5,
    max_iter: int = 300,
) -> LogisticRegressionModel:
    """Fit one model (eager: one Spark job per optimiser iteration)."""
    return lasso_logistic(reg_param, features, label, tol, max_iter).fit(df)


@dataclass(frozen=True)
class LassoFit:
    """The weights of one penalty of a grid."""

    reg_param: float
    intercept: float
    coefficients: DenseVector


def _loss_sums(rows: DataFrame, points: np.ndarray) -> np.ndarray:
    """Per point (weights, then intercept): summed log-loss, its gradient and its second derivatives, from one pass over ``rows``.

    ``rows`` has the features as an array ``x`` and the label ``y``.
    """
    width = points.shape[1]

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), 1 + width))
        curvature = np.zeros((width, len(points) * width))
        for part in parts:
            values, labels = part.column(0).flatten().to_numpy(), part.column(1).to_numpy()
            for at in range(0, len(labels), 512):
                y = labels[at : at + 512]
                x = np.column_stack([values[at * (width - 1) : (at + len(y)) * (width - 1)].reshape(len(y), width - 1), np.ones(len(y))])
                margins = x @ points.T
                small = np.exp(-np.abs(margins))
                chances = np.where(margins >= 0, 1.0, small) / (1.0 + small)
                total[:, 0] += (np.log1p(small) + np.maximum(margins, 0) - margins * y[:, None]).sum(axis=0)
                total[:, 1:] += (chances - y[:, None]).T @ x
                spread = small / (1.0 + small) ** 2
                curvature += x.T @ (spread[:, :, None] * x[:, None, :]).reshape(len(y), -1)  # all points in one product
        by_point = curvature.reshape(width, len(points), width).transpose(1, 0, 2).reshape(len(points), -1)
        yield pa.RecordBatch.from_pydict({"point": np.arange(len(points)), "sums": pa.array(list(np.hstack([total, by_point])), pa.list_(pa.float64()))})

    found = rows.mapInArrow(sums, "point long, sums array<double>").select("point", array_to_vector("sums").alias("sums"))
    by_point = {r["point"]: r["sums"].toArray() for r in found.groupBy("point").agg(Summarizer.sum(F.col("sums")).alias("sums")).collect()}
    return np.array([by_point[k] for k in range(len(points))])


def _lasso_step(point: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: float) -> np.ndarray:
    """The step to the least of the loss's quadratic approximation plus the penalty (feature-sign search).

    Weights that aren't 0 keep their signs while a linear system gives their best values; one that reaches 0 on
    the way there stays at 0, and a weight of 0 is let go when that lowers the sum.
    """
    width = len(point)
    bend = curvature + np.eye(width) * max(1e-10 * np.trace(curvature), 1e-12)
    aim = bend @ point - gradient
    limit = np.append(np.full(width - 1, penalty), 0.0)
    cost = lambda x: x @ (bend @ x) / 2 - aim @ x + limit @ np.abs(x)
    now, signs = point.copy(), np.sign(point)
    signs[-1] = 1.0
    for _ in range(20 * width):
        free = np.flatnonzero(signs)
        target = np.zeros(width)
        target[free] = np.linalg.solve(bend[np.ix_(free, free)], (aim - limit * signs)[free])
        crossing = free[(free < width - 1) & (target[free] * signs[free] < 0)]
        shares = np.append(now[crossing] / (now[crossing] - target[crossing]), 1.0)
        ways = now + shares[:, None] * (target - now)
        ways[np.arange(len(crossing)), crossing] = 0.0
        now = min(ways, key=cost)
        signs = np.sign(now)
        signs[-1] = 1.0
        slope = bend @ now - aim
        if np.abs(np.where(signs != 0, slope + limit * signs, 0.0)).max() > 1e-10:
            continue
        excess = np.where(signs == 0, np.abs(slope) - limit, 0.0)
        most = int(excess.argmax())
        if excess[most] <= 1e-10:
            break
        signs[most] = -np.sign(slope[most])
    return now - point


def _fit_points(arrays: DataFrame, penalties: np.ndarray, tol: float, max_iter: int) -> np.ndarray:
    """The best weights, then the intercept, for each penalty."""
    first = arrays.first()
    if first is None:
        raise ValueError("no rows to fit")
    rows, width = arrays.count(), len(first[0]) + 1
    points, steps = np.zeros((len(penalties), width)), np.zeros((len(penalties), width))
    values, promised, share = np.full(len(penalties), np.inf), np.zeros(len(penalties)), np.ones(len(penalties))
    running = np.arange(len(penalties))
    for _ in range(max_iter):
        tried = points[running] + share[running, None] * steps[running]
        sums = _loss_sums(arrays, tried) / rows
        reached = sums[:, 0] + penalties[running] * np.abs(tried[:, :-1]).sum(axis=1)
        better = reached <= values[running] - 1e-4 * share[running] * promised[running]
        share[running[~better]] /= 2  # too long a step is tried again at half its length
        moved, sums = running[better], sums[better]
        points[moved], values[moved], share[moved] = tried[better], reached[better], 1.0
        gradients, curvatures = sums[:, 1 : 1 + width], sums[:, 1 + width :].reshape(-1, width, width)
        for k, gradient, curvature in zip(moved, gradients, curvatures):
            steps[k] = _lasso_step(points[k], gradient, curvature, penalties[k])
        lasso = np.abs(points[moved, :-1]).sum(axis=1) - np.abs(points[moved, :-1] + steps[moved, :-1]).sum(axis=1)
        promised[moved] = penalties[moved] * lasso - (gradients * steps[moved]).sum(axis=1)
        ended = (promised < tol) | (share < 1e-6)
        last = moved[promised[moved] < tol]
        points[last] += steps[last]
        running = running[~ended[running]]
        if not len(running):
            break
    return points


def fit_grid(
    df: DataFrame,
    reg_params: Sequence[float],
    features: str = "scaled",
    label: str = "label",
    parallelism: int | None = None,
    tol: float = 1e-9,
    max_iter: int = 100,
) -> list[LassoFit]:
    """Fit one model per penalty, all of them or ``parallelism`` at a time, results in grid order.

    The models fitted at a time share their passes over the features, which are unpacked and persisted once. Each pass sums
    the loss and its first and second derivatives for every model, from which the next weights follow
    (Newton's method), so that a grid takes about as many passes as its slowest fit: ten or twenty. A fit ends when a
    step promises to lower the mean loss by less than ``tol``.
    """
    if parallelism and parallelism < len(reg_params):
        parts = [reg_params[i : i + parallelism] for i in range(0, len(reg_params), parallelism)]
        return [m for part in parts for m in fit_grid(df, part, features, label, None, tol, max_iter)]
    arrays = df.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points = _fit_points(arrays, np.array(reg_params, float), tol, max_iter)
    finally:
        arrays.unpersist()
    return [LassoFit(float(r), float(p[-1]), DenseVector(p[:-1])) for r, p in zip(reg_params, points)]


def weights_of(model: LogisticRegressionModel | LassoFit) -> list[float]:
    return [float(w) for w in model.coefficients.toArray()]


def n_nonzero(model: LogisticRegressionModel | LassoFit) -> int:
    return sum(1 for w in weights_of(model) if w != 0.0)


def l1_norm(model: LogisticRegressionModel | LassoFit) -> float:
    return float(sum(abs(w) for w in weights_of(model)))


def margins_of_models(df: DataFrame, vector: str, label: str, models: Sequence[LogisticRegressionModel | LassoFit]) -> DataFrame:
    """One ``(label, model, margin)`` row per row and model, scored on ``vector``.

    Each margin is ``intercept + w . x`` over the model's non-zero weights, added in feature order, so that
    equal rows have equal margins. A whole grid of models is scored in one pass over the rows.
    """
    weights = [(float(m.intercept), [(j, w) for j, w in enumerate(weights_of(m)) if w != 0.0]) for m in models]

    def margins(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            x = np.ascontiguousarray(part.column(0).flatten().to_numpy().reshape(part.num_rows, -1).T)
            for i, (intercept, terms) in enumerate(weights):
                total = np.full(part.num_rows, intercept)
                for j, w in terms:
                    total += w * x[j]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(np.full(part.num_rows, i, np.int32)), pa.array(total)], [label, "model", "margin"])

    arrays = df.select(vector_to_array(F.col(vector)).alias("x"), F.col(label).cast("double").alias(label))
    return arrays.mapInArrow(margins, f"`{label}` double, model int, margin double")


def coefficient_rows(model: LogisticRegressionModel, feature_names: Sequence[str]) -> list[tuple[str, float]]:
    """``(term, value)`` pairs: the intercept, then ``coef:<feature>`` in feature order."""
    rows = [("intercept", float(model.intercept))]
    rows += [(f"coef:{name}", w) for name, w in zip(feature_names, weights_of(model))]
    return rows


def model_report(spark: SparkSession, model: LogisticRegressionModel, feature_names: Sequence[str]) -> DataFrame:
    """Intercept, coefficients, penalty and its base-10 logarithm (null for a zero penalty)."""
    reg = float(model.getRegParam())
    rows = coefficient_rows(model, feature_names)
    rows += [("reg_param", reg), ("log10_reg_param", math.log10(reg) if reg > 0 else None)]
    return spark.createDataFrame(rows, "term string, value double")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a scoring pipeline; ``overwrite`` replaces an earlier model at ``path``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def pipeline_margin(scored: DataFrame, raw: str = "rawPrediction") -> F.Column:
    """The margin of the positive class from a fitted classifier's raw prediction vector."""
    return vector_to_array(F.col(raw))[1]


def pipeline_probability(scored: DataFrame, probability: str = "probability") -> F.Column:
    return vector_to_array(F.col(probability))[1]
