"""Explanations, calibration and comparisons of the classifier on the small tables."""

import numpy as np
import pytest

from transitlab.plans import model_checks as mc
from transitlab.plans import model_jobs as mj
from transitlab.plans.cleaning_jobs import clean_catalogue_parquet

GRID = [0.001]


def test_contributions_sum_to_the_margin(spark, sf001):
    rows = mc.explain_arrival_scores(spark, sf001, reg_params=GRID).collect()
    totals = {}
    for r in rows:
        totals[r.rowid] = totals.get(r.rowid, 0.0) + r.contribution
    assert len(rows) == 29 * len(totals) and {r.value for r in rows if r.term == "intercept"} == {None}
    assert {r.contribution for r in rows if r.term == "koi_eccen"} == {0.0}
    path = mc.new_run_dir(spark, "test-explain")
    run = mj.train(mj.read_table(spark, sf001, "koi_cleaned"), reg_params=GRID, model_path=path)
    arrivals = mj.read_table(spark, sf001, "koi_arrivals").dropDuplicates(["rowid"])
    scored = run.model.transform(mj.model_inputs(arrivals, ["rowid"], run.features))
    margins = {r.rowid: r.margin for r in scored.select("rowid", mj.pipeline_margin(scored).alias("margin")).collect()}
    assert set(totals) == set(margins)
    assert all(totals[k] == pytest.approx(m, abs=1e-6) for k, m in margins.items())


def pooled(labels):
    """Blocks (sum, count) of the best rising sequence, by merging neighbours that fall."""
    blocks = []
    for total, n in labels:
        blocks.append([total, n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += n
    return blocks


def test_calibration_is_the_best_rising_function(spark, sf001):
    rng = np.random.default_rng(1)
    probability = np.round(rng.random(600), 2)  # with ties
    label = (rng.random(600) < probability**2).astype(float)
    scored = spark.createDataFrame([(float(p), float(y)) for p, y in zip(probability, label)], "probability double, label double")
    got = {r.probability: r.calibrated for r in mc.fit_calibration(scored).transform(scored).collect()}
    values = sorted(set(probability))
    sums = [(label[probability == v].sum(), int((probability == v).sum())) for v in values]
    want, at = {}, 0
    for total, n in pooled(sums):
        left = n
        while left:
            want[float(values[at])] = total / n
            left -= sums[at][1]
            at += 1
    assert got == pytest.approx(want)

    rows = mc.calibrated_probabilities(spark, sf001, reg_params=GRID).orderBy("probability").collect()
    assert np.mean([r.calibrated for r in rows]) == pytest.approx(np.mean([r.label for r in rows]))
    assert all(a.calibrated <= b.calibrated + 1e-12 for a, b in zip(rows, rows[1:]))


def test_boosted_trees_against_the_lasso(spark, sf001):
    rows = {r.model: r for r in mc.boosted_tree_challenger(spark, sf001, reg_params=GRID, trees=8).collect()}
    report = {r.term: r.value for r in mj.train_with_penalty_grid(spark, sf001, GRID).collect()}
    assert set(rows) == {"lasso", "boosted_trees"} and rows["lasso"].n_test == rows["boosted_trees"].n_test
    assert (rows["lasso"].test_auc, rows["lasso"].test_accuracy) == pytest.approx((report["test_auc"], report["test_accuracy"]))
    assert min(r.test_accuracy for r in rows.values()) > 0.8


def test_stars_stay_in_one_fold(spark, sf001):
    rows = mc.cross_validate_by_star(spark, sf001).collect()
    assert [r.fold for r in sorted(rows)] == list(range(5)) and min(r.test_accuracy for r in rows) > 0.8
    assert sum(r.n_test for r in rows) == clean_catalogue_parquet(spark, sf001).count()
    decided = mj.read_table(spark, sf001, "koi_cumulative").where("koi_disposition IS DISTINCT FROM 'CANDIDATE'")
    assert sum(r.n_stars for r in rows) == decided.select("kepid").distinct().count()


def test_interval_equals_a_resampled_one(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(800):
        label = float(rng.random() < 0.4)
        first = label + rng.normal()
        rows += [(i, label, float(first), float(first + 0.7 * rng.normal()))] * (1 + i % 3 // 2)  # some objects have two rows
    scored = spark.createDataFrame(rows, "rowid long, label double, champion double, challenger double")
    got = mc.compare_areas(scored, "rowid", "champion", "challenger").first()

    table = np.array(rows)

    def difference(weights):
        w = weights[table[:, 0].astype(int)]
        areas = []
        for score in (table[:, 2], table[:, 3]):
            order = np.argsort(score)
            positive, negative = w[order] * table[order, 1], w[order] * (1 - table[order, 1])
            ties = np.unique(score[order], return_inverse=True)[1]
            p, n = np.bincount(ties, positive), np.bincount(ties, negative)
            areas.append((p * (np.cumsum(n) - n / 2)).sum() / p.sum() / n.sum())
        return areas[1] - areas[0]

    drawn = [difference(np.bincount(rng.integers(0, 800, 800), minlength=800)) for _ in range(4000)]
    lower, upper = np.quantile(drawn, [0.025, 0.975])
    assert got.difference == pytest.approx(difference(np.ones(800))) and got.n_objects == 800
    assert max(abs(got.lower - lower), abs(got.upper - upper)) < 0.15 * (upper - lower)
    same = mc.compare_areas(scored, "rowid", "champion", "champion").first()
    assert (same.difference, same.lower, same.upper) == (0, 0, 0)
    turned = mc.compare_areas(scored, "rowid", "challenger", "champion").first()
    assert (turned.difference, turned.lower, turned.upper) == pytest.approx((-got.difference, -got.upper, -got.lower))
    assert tuple(mc.compare_areas(scored.where("label = 1"), "rowid", "champion", "challenger").first())[1:] == (None,) * 5


def test_objects_are_drawn_once_for_both_scores(spark, monkeypatch):
    scored = spark.range(200).selectExpr("id AS rowid", "double(id % 3 = 0) AS label", "rand(1) AS champion", "rand(2) AS challenger")
    passes, original = [], type(scored).mapInPandas
    monkeypatch.setattr(type(scored), "mapInPandas", lambda *a, **k: passes.append(1) or original(*a, **k))
    found = mc.compare_areas(scored, "rowid", "champion", "challenger").first()
    assert len(passes) == 1 and found.lower < found.difference < found.upper
