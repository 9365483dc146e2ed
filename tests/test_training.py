"""Training checks: optimality conditions of the L1 fit, tuning choices, reloaded models."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.helpers import scale_dir
from transitlab.operators.training import fit_grid, fit_lasso_logistic, model_report, n_nonzero
from transitlab.plans import model_jobs as mj
from transitlab.plans.training import evaluate, first_best, prepare, scale, score_pipeline, scoring_pipeline, train, tune
from transitlab.session import new_run_dir
from transitlab.sources.parquet import read_table


@pytest.fixture(scope="module")
def cleaned(spark):
    return read_table(spark, scale_dir("sf0.01"), "koi_cleaned")


def _gradient(model, rows):
    x = np.array([r.scaled.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    w = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ w + model.intercept)))
    return x.T @ (p - y) / len(y), float(np.mean(p - y)), w


@pytest.mark.parametrize("reg_param", [0.001, 0.01])
def test_l1_fit_meets_optimality_conditions(cleaned, reg_param):
    data = prepare(cleaned)
    _, scaled = scale(data, "all")
    try:
        model = fit_lasso_logistic(scaled, reg_param)
        rows = scaled.select("scaled", "label").collect()
    finally:
        scaled.unpersist()
    grad, grad_intercept, w = _gradient(model, rows)
    assert abs(grad_intercept) < 1e-3
    for g, wj in zip(grad, w):
        if wj != 0:
            assert g == pytest.approx(-reg_param * np.sign(wj), abs=1e-3)
        else:
            assert abs(g) <= reg_param + 1e-3
    assert w[data.features.index("koi_eccen")] == 0.0


def test_largest_penalty_gives_log_odds_intercept(spark, sf001):
    path = mj.regularization_path(spark, sf001, reg_params=[1.0]).first()
    assert path["n_nonzero"] == 0 and path["l1_norm"] == 0.0
    rows = read_table(spark, sf001, "koi_cleaned")
    data = prepare(rows)
    train_rows = data.base.filter(data.is_train())
    positives = train_rows.filter("label = 1.0").count()
    share = positives / train_rows.count()
    assert path["intercept"] == pytest.approx(np.log(share / (1 - share)), abs=1e-4)


def test_assembled_vectors_hold_every_feature_in_table_order(spark, sf001, cleaned):
    features = [c for c in cleaned.columns if c not in ("rowid", "koi_disposition")]
    assert len(features) == 28
    got = mj.assemble_feature_vectors(spark, sf001)
    vector = next(c for c in got.columns if dict(got.dtypes)[c] == "array<double>")
    want = Counter((r.rowid, float(r.koi_disposition == "FALSE POSITIVE"), tuple(float(r[c]) for c in features)) for r in cleaned.collect())
    assert Counter((r.rowid, r.label, tuple(r[vector])) for r in got.collect()) == want


@pytest.mark.parametrize("reg_param,log10", [(0.01, -2.0), (0.0, None)])
def test_report_tells_the_fitted_model(spark, cleaned, reg_param, log10):
    data = prepare(cleaned)
    _, scaled = scale(data, "train")
    try:
        model = fit_lasso_logistic(scaled, reg_param)
    finally:
        scaled.unpersist()
    report = {r.term: r.value for r in model_report(spark, model, data.features).collect()}
    want = {"intercept": model.intercept, "reg_param": reg_param, "log10_reg_param": log10}
    assert report == want | {f"coef:{f}": w for f, w in zip(data.features, model.coefficients.toArray())}


def test_tuned_report_is_that_of_the_best_penalty(spark, sf001, cleaned):
    report = {r.term: r.value for r in mj.tuned_model_report(spark, sf001, reg_params=[0.3, 0.001]).collect()}
    assert report["reg_param"] == 0.001 and report["log10_reg_param"] == pytest.approx(-3) and len(report) == 31
    data = prepare(cleaned)
    _, scaled = scale(data, "train")
    try:
        model = fit_lasso_logistic(scaled.filter(data.is_train()), 0.001)
    finally:
        scaled.unpersist()
    assert [report[f"coef:{f}"] for f in data.features] == pytest.approx(list(model.coefficients), abs=1e-6)


def test_first_best_takes_the_first_maximum():
    assert first_best([0.5, 0.9, 0.9, None]) == 1
    assert first_best([None, float("nan"), 0.1]) == 2


def test_tuning_picks_the_best_validation_area(cleaned):
    data = prepare(cleaned)
    _, scaled = scale(data, "train")
    try:
        tuning = tune(data, scaled, [1e-4, 1e-2, 1.0], parallelism=3)
    finally:
        scaled.unpersist()
    assert tuning.aucs[tuning.best] == max(a for a in tuning.aucs if a is not None)
    assert tuning.aucs[2] == pytest.approx(0.5) and n_nonzero(tuning.models[2]) == 0


def test_test_rows_are_scored_as_by_the_saved_model(spark, cleaned):
    data = prepare(cleaned)
    scaler, scaled = scale(data)
    classifier = fit_lasso_logistic(scaled.filter(data.is_train()), 0.001)
    auc, confusion = evaluate(classifier, scaled.filter(data.is_test()))
    scaled.unpersist()
    scored = score_pipeline(scoring_pipeline(data, scaler, classifier), data.base.filter(data.is_test()), ["label"])
    rows = scored.collect()
    assert {(y, p): n for y, p, n in confusion} == Counter((r.label, r.prediction) for r in rows)
    margins = {y: np.array([r.margin for r in rows if r.label == y]) for y in (0.0, 1.0)}
    pairs = margins[1.0][:, None] - margins[0.0][None, :]
    assert auc == pytest.approx(((pairs > 0) + (pairs == 0) / 2).mean(), abs=1e-12)


def test_training_job_reports_saves_and_reloads(spark, cleaned):
    path = f"{new_run_dir(spark, 'test-train')}/model"
    run = train(cleaned, reg_params=[1e-3, 1e-2], model_path=path)
    report = {r.term: r.value for r in run.report(spark).collect()}
    assert report["reg_param"] in (1e-3, 1e-2)
    assert report["test_accuracy"] > 0.80
    assert {f"coef:{f}" for f in run.features} <= set(report)
    assert sum(c for _, _, c in run.confusion) == run.n_test > 0


def test_save_and_reload_gives_identical_margins(spark, sf001):
    rows = mj.save_and_reload_model(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "koi_cleaned").count()
    assert all(r.margin == r.margin_reloaded for r in rows)


def test_candidate_ranking_is_ordered(spark, sf001):
    rows = mj.rank_candidates_by_fp_probability(spark, sf001, k=20).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.probability, r.rowid) for r in rows]
    assert keys == sorted(keys)


def _last_job(spark) -> int:
    spark.sparkContext.setJobGroup("numbered", "numbered")
    spark.range(1).count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup("numbered"))


def test_a_grid_is_fitted_in_shared_passes(spark):
    noisy = (F.rand(4) < 1 / (1 + F.exp(-2 * F.col("a") + F.col("b")))).cast("double")
    rows = spark.range(2000).select(F.randn(1).alias("a"), F.randn(2).alias("b"), F.randn(3).alias("c")).withColumn("label", noisy)
    rows = rows.select("label", array_to_vector(F.array("a", "b", "c", F.col("a") + F.col("b"))).alias("scaled")).persist()
    grid = [1e-6, 1e-4, 1e-2, 0.1, 1.0]
    before = _last_job(spark)
    fits = fit_grid(rows, grid)
    assert _last_job(spark) - before < 60
    collected = rows.collect()
    for fit, penalty in zip(fits, grid):
        slopes, slope, weights = _gradient(fit, collected)
        assert fit.reg_param == penalty and abs(slope) < 1e-6
        assert np.all(np.abs(slopes) <= penalty + 1e-6)
        assert np.allclose(slopes[weights != 0], -penalty * np.sign(weights[weights != 0]), atol=1e-6)
    share = np.mean([r.label for r in collected])
    assert n_nonzero(fits[-1]) == 0 and fits[-1].intercept == pytest.approx(np.log(share / (1 - share)), abs=1e-6)
    rows.unpersist()
