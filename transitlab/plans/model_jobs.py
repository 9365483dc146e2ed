"""Feature, evaluation and training jobs over the cleaned table, and scoring jobs.

Jobs that score with given weights default to ``margin = -3 + 12 * koi_ror``, a
fixed linear score that lets the evaluation steps be checked without an
optimiser. Jobs that train write their model under a fresh folder of the
session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.functions.expressions import (
    CANDIDATE,
    DEFAULT_INTERCEPT,
    DEFAULT_WEIGHTS,
    binary_label,
    hash_split_value,
)
from transitlab.operators.cleaning import add_error_bounds, fill_numeric_nulls
from transitlab.operators.evaluation import (
    accuracy,
    approx_area_under_roc,
    area_under_roc,
    confusion_matrix,
    evaluation_metrics,
    score_with_weights,
)
from transitlab.operators.features import (
    assemble_features,
    densify_vectors,
    feature_arrays,
    feature_columns,
    keyed_split,
    random_split,
    scaler_statistics,
    standardize_columns,
)
from transitlab.operators.projection import select_columns
from transitlab.operators.training import (
    coefficient_rows,
    fit_grid,
    fit_lasso_logistic,
    l1_norm,
    load_model,
    model_report,
    n_nonzero,
    penalty_grid,
    pipeline_margin,
    pipeline_probability,
    save_model,
)
from transitlab.plans.catalogue import ARRIVALS, CLEANED, DROPPED_COLUMNS, KEY, LABEL, LEAKING_FLAGS, RADIUS_RATIO, RAW_CATALOGUE
from transitlab.plans.cleaning import clean
from transitlab.plans.training import prepare, scale, scoring_pipeline, train, tune
from transitlab.session import new_run_dir
from transitlab.sources.formats import load_by_format
from transitlab.sources.parquet import read_parquet, read_table, write_parquet

BOUND_COLUMNS = ("koi_ror_max", "koi_ror_min")


# SQL statements (DuckDB dialect) of what the jobs below return, over views named
# after the tables; the tests compare each job with its statement. The split value
# is the first eight hex digits of md5('12345:' || rowid) over 2^32.
ENCODE_CLEANED_LABELS_SQL = """
SELECT rowid, koi_disposition, CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1.0 ELSE 0.0 END AS label FROM koi_cleaned
"""

KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT rowid, u, CASE WHEN u >= 0.9 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT rowid, CAST('0x' || substr(md5('12345:' || CAST(rowid AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u FROM koi_cleaned)
"""

LABEL_COUNTS_PER_SPLIT_SQL = """
SELECT CASE WHEN CAST('0x' || substr(md5('12345:' || CAST(rowid AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 >= 0.9 THEN 'test' ELSE 'train' END AS split, CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1.0 ELSE 0.0 END AS label, count(*) AS count
FROM koi_cleaned GROUP BY 1, 2
"""

PREDICT_WITH_WEIGHTS_SQL = """
SELECT rowid, (-3.0 + 12.0 * koi_ror) AS margin, 1.0 / (1.0 + exp(-(-3.0 + 12.0 * koi_ror))) AS probability,
       CASE WHEN (-3.0 + 12.0 * koi_ror) > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM koi_cleaned
"""

CONFUSION_MATRIX_WITH_WEIGHTS_SQL = """
SELECT CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1.0 ELSE 0.0 END AS label, CASE WHEN (-3.0 + 12.0 * koi_ror) > 0 THEN 1.0 ELSE 0.0 END AS prediction, count(*) AS count
FROM koi_cleaned GROUP BY 1, 2
"""

ACCURACY_WITH_WEIGHTS_SQL = """
SELECT avg(CASE WHEN CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1.0 ELSE 0.0 END = CASE WHEN (-3.0 + 12.0 * koi_ror) > 0 THEN 1.0 ELSE 0.0 END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM koi_cleaned
"""

# Exact area under the ROC curve by the rank-sum formula, ties taking their mid-rank.
AREA_UNDER_ROC_OF_SCORE_SQL = """
WITH s AS (SELECT (-3.0 + 12.0 * koi_ror) AS score, CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1 ELSE 0 END AS y FROM koi_cleaned),
     r AS (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid FROM s)
SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
            THEN (sum(CASE WHEN y = 1 THEN mid END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auc
FROM r
"""

EVALUATION_REPORT_WITH_WEIGHTS_SQL = """
WITH t AS (SELECT (-3.0 + 12.0 * koi_ror) AS score, CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1.0 ELSE 0.0 END AS y, CASE WHEN (-3.0 + 12.0 * koi_ror) > 0 THEN 1.0 ELSE 0.0 END AS p
           FROM koi_cleaned WHERE CAST('0x' || substr(md5('12345:' || CAST(rowid AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 >= 0.9),
     r AS (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid FROM t),
     a AS (SELECT (sum(CASE WHEN y = 1 THEN mid END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) AS auc FROM r),
     c AS (SELECT count(*) AS n, sum(CASE WHEN y = 1 AND p = 1 THEN 1 ELSE 0 END) AS tp,
                  sum(CASE WHEN y = 0 AND p = 1 THEN 1 ELSE 0 END) AS fp,
                  sum(CASE WHEN y = 0 AND p = 0 THEN 1 ELSE 0 END) AS tn,
                  sum(CASE WHEN y = 1 AND p = 0 THEN 1 ELSE 0 END) AS fn FROM t)
SELECT 'n_test' AS metric, CAST(n AS DOUBLE) AS value FROM c
UNION ALL SELECT 'auc', auc FROM a
UNION ALL SELECT 'accuracy', (tp + tn) / n FROM c
UNION ALL SELECT 'tp', tp FROM c
UNION ALL SELECT 'fp', fp FROM c
UNION ALL SELECT 'tn', tn FROM c
UNION ALL SELECT 'fn', fn FROM c
"""

SCORE_CANDIDATES_WITH_WEIGHTS_SQL = """
WITH c AS (SELECT rowid, kepoi_name, -3.0 + 12.0 * CASE WHEN koi_ror IS NULL OR isnan(koi_ror) THEN 0.0 ELSE koi_ror END AS margin
           FROM koi_cumulative WHERE koi_disposition = 'CANDIDATE')
SELECT rowid, kepoi_name, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM c
"""


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLEANED)


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", binary_label(LABEL))


def _features(df: DataFrame) -> list[str]:
    return feature_columns(df, [KEY, LABEL])


# Labels and features -------------------------------------------------------


def encode_cleaned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, disposition text and its 0/1 label (1.0 only for an exact ``FALSE POSITIVE``)."""
    df = _cleaned(spark, data_dir)
    return df.select(col(KEY), col(LABEL), binary_label(LABEL).alias("label"))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and every feature as a double array; fails naming unusable columns."""
    return feature_arrays(_cleaned(spark, data_dir), KEY, LABEL)


def densify_cleaned_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled vectors made dense, shown as arrays with every position present."""
    df = _cleaned(spark, data_dir)
    features = _features(df)
    assembled = assemble_features(_labelled(df).select(KEY, "label", *features), features)
    dense = densify_vectors(assembled, "features")
    return dense.select(KEY, "label", vector_to_array(F.col("features")).alias("features"))


def standardize_cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and each feature as ``(x - mean) / stddev`` over all rows (0.0 for zero deviation)."""
    df = _labelled(_cleaned(spark, data_dir))
    return standardize_columns(df, _features(_cleaned(spark, data_dir)), keep=[KEY, "label"])


def cleaned_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature, as standardisation uses them."""
    df = _cleaned(spark, data_dir)
    return scaler_statistics(df, _features(df))


def keyed_train_test_split(spark: SparkSession, data_dir: str, seed: int = 12345, test_from: float = 0.9) -> DataFrame:
    """One row per distinct key: split value ``u`` and side (``test`` when u >= 0.9)."""
    keys = _cleaned(spark, data_dir).select(col(KEY)).distinct()
    return keyed_split(keys, KEY, seed, test_from).select(KEY, "u", "split")


def label_counts_per_split(spark: SparkSession, data_dir: str, seed: int = 12345, test_from: float = 0.9) -> DataFrame:
    """Rows per (split side, label), to check that the hash split keeps the class balance."""
    df = keyed_split(_labelled(_cleaned(spark, data_dir)), KEY, seed, test_from)
    return df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("count"))


def random_train_test_split(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Every cleaned row with its side of a seeded 90/10 random split by row."""
    rows = _cleaned(spark, data_dir).select(col(KEY), col(LABEL))
    return random_split(rows, 0.1, seed)


# Evaluation with given weights ---------------------------------------------


def _weighted(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None,
    intercept: float,
    keep: Sequence[str] = (KEY, "label"),
) -> DataFrame:
    df = _labelled(_cleaned(spark, data_dir))
    return score_with_weights(df, weights or DEFAULT_WEIGHTS, intercept, keep=keep)


def area_under_roc_of_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """Exact area under the ROC curve of a linear score against the false-positive label."""
    return area_under_roc(_weighted(spark, data_dir, weights, intercept), "margin", "label")


def approx_area_under_roc_of_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """Area under the ROC curve from at most 1,000 thresholds of a linear score."""
    return approx_area_under_roc(_weighted(spark, data_dir, weights, intercept), "margin", "label", 1000)


def predict_with_weights(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """Per cleaned row: key, margin, probability and predicted class for given weights."""
    df = _cleaned(spark, data_dir)
    return score_with_weights(df, weights or DEFAULT_WEIGHTS, intercept, keep=[KEY])


def confusion_matrix_with_weights(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """Rows per (label, predicted class) for given weights; absent pairs are absent."""
    return confusion_matrix(_weighted(spark, data_dir, weights, intercept))


def accuracy_with_weights(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """Share of cleaned rows whose predicted class equals the label, for given weights."""
    return accuracy(_weighted(spark, data_dir, weights, intercept))


def evaluation_report_with_weights(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    intercept: float = DEFAULT_INTERCEPT,
    seed: int = 12345,
    test_from: float = 0.9,
) -> DataFrame:
    """Area, accuracy and confusion counts of given weights over the held-out test rows."""
    df = _labelled(_cleaned(spark, data_dir))
    test_rows = df.filter(hash_split_value(KEY, seed) >= F.lit(test_from))
    return evaluation_metrics(score_with_weights(test_rows, weights or DEFAULT_WEIGHTS, intercept, keep=[KEY, "label"]))


# Training -------------------------------------------------------------------


def fit_lasso_logistic_on_cleaned(spark: SparkSession, data_dir: str, reg_param: float = 0.001) -> DataFrame:
    """Intercept and standardised weights of one L1 fit on all cleaned rows."""
    data = prepare(_cleaned(spark, data_dir))
    _, scaled = scale(data, "all")
    try:
        model = fit_lasso_logistic(scaled, reg_param)
    finally:
        scaled.unpersist()
    return spark.createDataFrame(coefficient_rows(model, data.features), "term string, value double")


def _tuned(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None, scale_on: str, refit: bool = True):
    data = prepare(_cleaned(spark, data_dir))
    _, scaled = scale(data, scale_on)
    try:
        tuning = tune(data, scaled, reg_params)
        final = fit_lasso_logistic(scaled.filter(data.is_train()), tuning.reg_param) if refit else None
    finally:
        scaled.unpersist()
    return data, tuning, final


def tune_reg_param(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """The penalty with the best validation area, that area, and the refitted model's non-zero weights.

    Standardisation is fitted on the training rows.
    """
    _, tuning, final = _tuned(spark, data_dir, reg_params, "train")
    return spark.createDataFrame(
        [(tuning.reg_param, tuning.validation_auc, n_nonzero(final))], "reg_param double, validation_auc double, n_nonzero int"
    )


def validation_auc_per_penalty(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """Validation area and non-zero weights of every grid penalty (scaler fitted on the fit rows)."""
    _, tuning, _ = _tuned(spark, data_dir, reg_params, "fit", refit=False)
    rows = [(r, auc, n_nonzero(m)) for r, auc, m in zip(tuning.grid, tuning.aucs, tuning.models)]
    return spark.createDataFrame(rows, "reg_param double, validation_auc double, n_nonzero int")


def tuned_model_report(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """Intercept, weights, penalty and log10 penalty of the model the tuning step picks."""
    data, _, final = _tuned(spark, data_dir, reg_params, "train")
    return model_report(spark, final, data.features)


def regularization_path(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """Non-zero weights, L1 norm and intercept of a fit at every grid penalty on the training rows."""
    data = prepare(_cleaned(spark, data_dir))
    _, scaled = scale(data, "train")
    grid = penalty_grid(reg_params)
    try:
        models = fit_grid(scaled.filter(data.is_train()), grid)
    finally:
        scaled.unpersist()
    rows = [(r, n_nonzero(m), l1_norm(m), float(m.intercept)) for r, m in zip(grid, models)]
    return spark.createDataFrame(rows, "reg_param double, n_nonzero int, l1_norm double, intercept double")


def save_and_reload_model(spark: SparkSession, data_dir: str, reg_param: float = 0.001) -> DataFrame:
    """Save a scoring model twice to one folder (the second replaces the first), reload it and
    score every cleaned row with both: key, margin and margin of the reloaded model."""
    df = _cleaned(spark, data_dir)
    data = prepare(df)
    scaler, scaled = scale(data, "all")
    try:
        classifier = fit_lasso_logistic(scaled, reg_param)
    finally:
        scaled.unpersist()
    model = scoring_pipeline(data, scaler, classifier)
    path = f"{new_run_dir(spark, 'model')}/model"
    save_model(model, path)
    save_model(model, path, overwrite=True)
    reloaded = load_model(path)
    first = model.transform(df)
    first = first.select(*df.columns, pipeline_margin(first).alias("_m1"))
    second = reloaded.transform(first)
    return second.select(col(KEY), F.col("_m1").alias("margin"), pipeline_margin(second).alias("margin_reloaded"))


def train_lasso_classifier(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The training job on the cleaned table read as ``csv`` or ``parquet``; returns its report.

    The model is saved under a fresh folder of this run.
    """
    df = load_by_format(spark, fmt, f"{data_dir.rstrip('/')}/{CLEANED}.{fmt}")
    run = train(df, model_path=f"{new_run_dir(spark, 'lasso')}/model")
    return run.report(spark)


def train_with_penalty_grid(spark: SparkSession, data_dir: str, reg_params: Sequence[float] = (1e-4, 1e-3, 1e-2)) -> DataFrame:
    """The training job on the cleaned Parquet table with the caller's penalties, in order."""
    df = read_table(spark, data_dir, CLEANED)
    run = train(df, reg_params=list(reg_params), model_path=f"{new_run_dir(spark, 'lasso-grid')}/model")
    return run.report(spark)


def clean_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw catalogue, write the cleaned table, read it back and train on it."""
    run_dir = new_run_dir(spark, "clean-train")
    cleaned_path = f"{run_dir}/cleaned"
    write_parquet(clean(read_table(spark, data_dir, RAW_CATALOGUE)), cleaned_path)
    run = train(read_parquet(spark, cleaned_path), model_path=f"{run_dir}/model")
    return run.report(spark)


def train_with_leaking_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``clean_and_train`` but keeping the four false-positive flags, to measure their leak."""
    run_dir = new_run_dir(spark, "leaking-flags")
    drop = [c for c in DROPPED_COLUMNS if c not in set(LEAKING_FLAGS)]
    cleaned_path = f"{run_dir}/cleaned"
    write_parquet(clean(read_table(spark, data_dir, RAW_CATALOGUE), drop=drop), cleaned_path)
    run = train(read_parquet(spark, cleaned_path), model_path=f"{run_dir}/model")
    return run.report(spark, with_log=False)


# Scoring --------------------------------------------------------------------


def model_inputs(df: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the model's features: numeric null and NaN as 0, then the bounds.

    The radius-ratio bounds are recomputed from the filled value and errors.
    """
    base = [f for f in features if f not in BOUND_COLUMNS]
    filled = fill_numeric_nulls(select_columns(df, [*keep, *[f for f in base if f not in keep]]))
    value, upper, lower = RADIUS_RATIO
    return add_error_bounds(filled, value, upper, lower, *BOUND_COLUMNS)


def score_candidates_with_weights(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """Every undecided catalogue row scored with given weights, missing inputs counting as 0."""
    weights = weights or DEFAULT_WEIGHTS
    raw = read_table(spark, data_dir, RAW_CATALOGUE)
    candidates = raw.filter(col(LABEL) == F.lit(CANDIDATE))
    value, upper, lower = RADIUS_RATIO
    needed = sorted({*[w for w in weights if w not in BOUND_COLUMNS], value, upper, lower})
    inputs = model_inputs(candidates, [KEY, "kepoi_name"], needed)
    return score_with_weights(inputs, weights, intercept, keep=[KEY, "kepoi_name"], fill_missing=True)


def rank_candidates_by_fp_probability(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Train on the cleaned table, then rank undecided catalogue rows by false-positive probability.

    Exact repeated rows count once. The top ``k`` (ties by key) is a per-task
    top-k merged at the end, not a full sort.
    """
    run = train(_cleaned(spark, data_dir), model_path=f"{new_run_dir(spark, 'rank')}/model")
    raw = read_table(spark, data_dir, RAW_CATALOGUE)
    candidates = raw.filter(col(LABEL) == F.lit(CANDIDATE)).dropDuplicates()
    inputs = model_inputs(candidates, [KEY, "kepoi_name"], run.features)
    scored = run.model.transform(inputs)
    top = (
        scored.select(col(KEY), col("kepoi_name"), pipeline_probability(scored).alias("probability"))
        .orderBy(F.col("probability").desc(), F.col(KEY).asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("probability").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), KEY, "kepoi_name", "probability")


def score_arrivals_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, load it back and score each distinct arrival; the scores are written.

    Re-sent copies of an arrival are identical, so one row per key is kept.
    """
    run_dir = new_run_dir(spark, "score-arrivals")
    run = train(_cleaned(spark, data_dir), model_path=f"{run_dir}/model")
    model = load_model(f"{run_dir}/model")
    arrivals = read_table(spark, data_dir, ARRIVALS).dropDuplicates([KEY])
    scored = model.transform(model_inputs(arrivals, [KEY], run.features))
    margin = pipeline_margin(scored)
    out = scored.select(
        col(KEY),
        margin.alias("margin"),
        pipeline_probability(scored).alias("probability"),
        F.col("prediction"),
    )
    write_parquet(out, f"{run_dir}/scores")
    return read_parquet(spark, f"{run_dir}/scores")


def load_cleaned_by_format(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The cleaned table stored as ``koi_cleaned.<fmt>`` in ``data_dir``, loaded by format name."""
    return load_by_format(spark, fmt, f"{data_dir.rstrip('/')}/{CLEANED}.{fmt}")
