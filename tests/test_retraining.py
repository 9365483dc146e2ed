"""Retraining and backtests against pandas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import scale_dir
from transitlab.operators.training import load_model, pipeline_probability
from transitlab.plans import retraining_jobs
from transitlab.plans.model_jobs import model_inputs
from transitlab.plans.training import train
from transitlab.session import new_run_dir


def _area(scores, positive):
    a, b = scores[positive][:, None], scores[~positive][None, :]
    return ((a > b) + 0.5 * (a == b)).mean() if a.size and b.size else None


def test_backtest_matches_pandas(spark):
    folder = scale_dir("sf0.01")
    path = f"{new_run_dir(spark, 'backtest-test')}/model"
    run = train(spark.read.parquet(f"{folder}/koi_cleaned.parquet"), reg_params=[0.01], model_path=path)
    catalogue, vetting = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("koi_cumulative", "koi_vetting"))
    model = load_model(path)
    found = {r.year: r for r in retraining_jobs.backtest_model(model, run.features, catalogue, vetting).collect()}

    scored = model.transform(model_inputs(catalogue.where("koi_disposition = 'CANDIDATE'"), ["rowid"], run.features))
    scores = scored.select("rowid", pipeline_probability(scored).alias("p")).toPandas()
    decisions = vetting.withColumn("year", F.year("received_at")).toPandas()
    last = decisions[decisions.received_at == decisions.groupby("rowid").received_at.transform("max")]
    kinds = last.fillna({"koi_disposition": "none"}).groupby("rowid").agg(n=("koi_disposition", "nunique"), d=("koi_disposition", "first"), year=("year", "first"))
    kinds = kinds[(kinds.n == 1) & kinds.d.isin(["CONFIRMED", "FALSE POSITIVE"])]
    joined = scores.merge(kinds, left_on="rowid", right_index=True)
    assert set(found) == set(joined.year) and len(joined) > 0
    for year, rows in joined.groupby("year"):
        positive = (rows.d == "FALSE POSITIVE").to_numpy()
        got = found[year]
        assert (got.n_decided, got.n_false_positive) == (len(rows), positive.sum())
        assert got.accuracy == pytest.approx(np.mean((rows.p > 0.5) == positive))
        assert got.auc == pytest.approx(_area(rows.p.to_numpy(), positive))


def test_the_better_model_is_promoted(spark):
    rows = {r["model"]: r for r in retraining_jobs.retrain_and_promote_model(spark, scale_dir("sf0.01"), reg_params=[0.01]).collect()}
    champion, challenger = rows["champion"], rows["challenger"]
    assert champion.n_test == challenger.n_test > 0
    assert challenger.promoted == (challenger.test_auc > champion.test_auc) and champion.promoted != challenger.promoted
