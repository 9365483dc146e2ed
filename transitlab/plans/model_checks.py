"""Jobs that question the classifier: why it scores as it does, how far to trust it, and whether another does better."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.functions.expressions import binary_label, hash_split_value
from transitlab.operators.evaluation import area_under_roc, score_buckets
from transitlab.operators.features import assembler, feature_columns, fit_scaler, validate_features
from transitlab.operators.training import (
    fit_lasso_logistic,
    load_model,
    pipeline_margin,
    pipeline_probability,
    save_model,
    weights_of,
)
from transitlab.plans.catalogue import ARRIVALS, CLEANED, DROPPED_COLUMNS, KEY, LABEL, RAW_CATALOGUE
from transitlab.plans.cleaning import clean
from transitlab.plans.model_jobs import model_inputs
from transitlab.plans.retraining_jobs import compare_models, retrain
from transitlab.plans.training import SPLIT_SEED, prepare, train
from transitlab.session import new_run_dir
from transitlab.sources.parquet import read_table, staged

STAR = "kepid"
#: Times that the test objects are drawn anew, and classes of similar scores in which they are counted then.
DRAWS, CLASSES = 500, 1000


def contributions(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    """What each feature adds to the margin of every row: key, ``term``, ``value``, ``contribution``.

    ``model`` is a saved scoring pipeline. A feature adds its weight times its standardised value, so
    one at its training mean adds nothing. The term "intercept" has no value. The contributions of a
    row sum to its margin.
    """
    assembling, scaler, classifier = model.stages
    terms = [F.struct(F.lit("intercept").alias("term"), F.lit(None).cast("double").alias("value"), F.lit(float(classifier.intercept)).alias("contribution"))]
    for name, weight, mean, deviation in zip(assembling.getInputCols(), weights_of(classifier), scaler.mean, scaler.std):
        value = col(name).cast("double")
        rate = weight / deviation if deviation else 0.0
        terms.append(F.struct(F.lit(name).alias("term"), value.alias("value"), ((value - float(mean)) * float(rate)).alias("contribution")))
    return rows.select(col(key), F.inline(F.array(*terms)))


def explain_arrival_scores(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """How much each measurement pushes every new arrival towards or away from false positive."""
    path = f"{new_run_dir(spark, 'explain')}/model"
    run = train(read_table(spark, data_dir, CLEANED), reg_params=reg_params, model_path=path)
    arrivals = read_table(spark, data_dir, ARRIVALS).dropDuplicates([KEY])
    return contributions(load_model(path), model_inputs(arrivals, [KEY], run.features), KEY)


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The correction of ``probability`` that fits ``label`` best without changing the order of rows."""
    return IsotonicRegression(featuresCol="probability", labelCol="label", predictionCol="calibrated").fit(scored)


def calibrated_probabilities(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """Correct the saved classifier's probabilities on its test rows, and save the correction beside it.

    Among the rows with a corrected probability of 0.8, 80% are false positives.
    """
    run_dir = new_run_dir(spark, "calibration")
    cleaned = read_table(spark, data_dir, CLEANED)
    train(cleaned, reg_params=reg_params, model_path=f"{run_dir}/model")
    data = prepare(cleaned)
    scored = load_model(f"{run_dir}/model").transform(data.base.filter(data.is_test()))
    scored = staged(scored.select(KEY, "label", pipeline_probability(scored).alias("probability")), "calibration-rows")
    if scored.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    fit_calibration(scored).save(f"{run_dir}/calibration")
    return IsotonicRegressionModel.load(f"{run_dir}/calibration").transform(scored)


def boosted_tree_challenger(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None, trees: int = 30) -> DataFrame:
    """Train boosted trees on the lasso's training rows, save them, and compare both on its test rows."""
    run_dir = new_run_dir(spark, "boosted-trees")
    cleaned = read_table(spark, data_dir, CLEANED)
    train(cleaned, reg_params=reg_params, model_path=f"{run_dir}/lasso")
    data = prepare(cleaned)
    boosting = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=SPLIT_SEED, cacheNodeIds=True)
    boosted = PipelineModel(stages=[assembler(data.features), boosting.fit(data.assembled.filter(data.is_train()))])
    save_model(boosted, f"{run_dir}/boosted")
    models = {"lasso": load_model(f"{run_dir}/lasso"), "boosted_trees": load_model(f"{run_dir}/boosted")}
    return compare_models(models, data.base.filter(data.is_test()))


def cross_validate(rows: DataFrame, features: list[str], reg_param: float, folds: int) -> DataFrame:
    """Rows scored by models that have not seen their ``fold``: ``fold``, ``label``, ``margin``, ``prediction`` and the star.

    ``rows`` has ``fold``, ``label``, the star and the features. Each fold's model is standardised and
    fitted on the other folds alone.
    """
    assembled = assembler(features).transform(rows).select("fold", "label", STAR, "features").persist(StorageLevel.MEMORY_AND_DISK)
    scored = None
    try:
        for fold in range(folds):
            own, others = assembled.where(F.col("fold") == fold), assembled.where(F.col("fold") != fold)
            if own.isEmpty() or others.isEmpty():
                continue
            scaler = fit_scaler(others)
            model = fit_lasso_logistic(scaler.transform(others).select("label", "scaled"), reg_param)
            found = model.transform(scaler.transform(own))
            found = staged(found.select("fold", "label", STAR, pipeline_margin(found).alias("margin"), "prediction"), "scored-fold")
            scored = found if scored is None else scored.unionByName(found)
    finally:
        assembled.unpersist()
    if scored is None:
        raise ValueError("cross-validation needs rows of at least two folds")
    return scored


def cross_validate_by_star(spark: SparkSession, data_dir: str, reg_param: float = 0.001, folds: int = 5) -> DataFrame:
    """How well the classifier does on stars it has never seen: all objects of a star are in one fold."""
    kept = [c for c in DROPPED_COLUMNS if c != STAR]
    cleaned = staged(clean(read_table(spark, data_dir, RAW_CATALOGUE), drop=kept), "cleaned-with-stars")
    features = feature_columns(cleaned, [KEY, LABEL, STAR])
    validate_features(cleaned, features)
    fold = F.floor(hash_split_value(STAR, SPLIT_SEED) * folds).cast("int")
    scored = cross_validate(cleaned.select(fold.alias("fold"), binary_label(LABEL).alias("label"), STAR, *[col(c) for c in features]), features, reg_param, folds)
    right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    counts = scored.groupBy("fold").agg(F.count_distinct(STAR).alias("n_stars"), F.count("*").alias("n_test"), right.alias("test_accuracy"))
    areas = area_under_roc(scored, "margin", "label", group_cols=["fold"]).withColumnRenamed("auc", "test_auc")
    return counts.join(areas, "fold").select("fold", "n_stars", "n_test", "test_auc", "test_accuracy")


def _drawn_areas(scored: DataFrame, key: str, scores: Sequence[str]) -> list[np.ndarray]:
    """For each of ``scores``, its area under the ROC curve for all objects, then for every draw of them.

    Rows of one class of scores count as ties. Each object is drawn as often as a Poisson number that its key and the draw fix, once
    for all scores. Tasks sum these up per class of scores, so that only sums are shuffled.
    """
    cuts = [np.array(score_buckets(scored.select(score).distinct(), score, CLASSES)) for score in scores]
    starts = np.cumsum([0] + [2 * (len(c) + 1) for c in cuts])

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros((starts[-1], DRAWS + 1), np.int64)
        for part in parts:
            labels = part["label"].astype(int).to_numpy()
            places = [start + 2 * np.searchsorted(c, part[f"score{i}"], side="right") + labels for i, (start, c) in enumerate(zip(starts, cuts))]
            for of_row, seed in zip(np.column_stack(places), part["seed"].to_numpy(np.int64).view(np.uint64)):
                drawn = np.random.default_rng(seed).poisson(1.0, DRAWS)
                for place in of_row:
                    times[place, 0] += 1
                    times[place, 1:] += drawn
        used = np.flatnonzero(times.any(axis=1))
        yield pd.DataFrame({"place": used, "times": list(times[used])})

    rows = scored.select(*[F.col(score).alias(f"score{i}") for i, score in enumerate(scores)], "label", F.xxhash64(key).alias("seed"))
    counted = rows.mapInPandas(sums, "place long, times array<long>")
    counted = counted.select("place", F.posexplode("times").alias("draw", "n")).groupBy("place", "draw").agg(F.sum("n").alias("n"))
    times = np.zeros((starts[-1], DRAWS + 1))
    for row in counted.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("draw", "n")))["n"].alias("times")).toLocalIterator():
        times[row.place] = row.times
    areas = []
    for start, end in zip(starts, starts[1:]):
        negative, positive = times[start:end:2], times[start + 1 : end : 2]
        with np.errstate(invalid="ignore"):
            areas.append((positive * (np.cumsum(negative, axis=0) - negative / 2)).sum(axis=0) / positive.sum(axis=0) / negative.sum(axis=0))
    return areas


def compare_areas(scored: DataFrame, key: str, champion: str, challenger: str) -> DataFrame:
    """Both scores' areas under the ROC curve, their difference and its 95% interval, in one row.

    ``scored`` has the key, ``label`` and the two scores. The interval tells how the difference
    varies when the objects are drawn anew; all rows of a key are drawn together. Without both classes
    there is nothing to compare, and all but ``n_objects`` is null.
    """
    scored = staged(scored, "scored-twice")
    n_objects = scored.select(key).distinct().count()
    areas = [area_under_roc(scored, score, "label").first()["auc"] for score in (champion, challenger)]
    found = [None] * 5
    if None not in areas:
        difference = areas[1] - areas[0]
        of_champion, of_challenger = _drawn_areas(scored, key, (champion, challenger))
        drawn = of_challenger - of_champion
        # the classes of scores shift all draws alike, so the interval is moved to the exact difference
        lower, upper = np.nanquantile(drawn[1:], [0.025, 0.975]) + difference - drawn[0]
        found = [*areas, difference, float(lower), float(upper)]
    columns = ("champion_auc", "challenger_auc", "difference", "lower", "upper")
    return scored.sparkSession.createDataFrame([(n_objects, *found)], "n_objects long, " + ", ".join(f"{c} double" for c in columns))


def auc_confidence_interval(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """Whether a retrained classifier ranks the test objects better than the saved one by more than chance."""
    contest = retrain(spark, data_dir, new_run_dir(spark, "auc-interval"), reg_params)
    rows = contest.test_rows
    for name, model in contest.models().items():
        scored = model.transform(rows)
        rows = scored.select(*[col(c) for c in rows.columns], pipeline_margin(scored).alias(name))
    return compare_areas(rows.select(KEY, "label", "champion", "challenger"), KEY, "champion", "challenger")
