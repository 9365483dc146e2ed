"""Monitoring jobs, merges and text output on the tables and on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
from transitlab.operators.evaluation import area_under_roc
from transitlab.operators.features import random_split
from transitlab.operators.profiling import approx_cardinality, exact_quantiles, key_duplicate_report
from transitlab.operators.training import fit_grid
from transitlab.plans import model_jobs, monitoring_jobs
from transitlab.session import new_run_dir
from transitlab.sources.csv import read_csv, write_csv


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vetting_statistics_match_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for job, sql in (
        (monitoring_jobs.profile_vetting_delays, monitoring_jobs.VETTING_DELAYS_SQL),
        (monitoring_jobs.vetting_reversal_counts, monitoring_jobs.VETTING_REVERSALS_SQL),
    ):
        con = duck(folder)
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))


def test_correlations_and_drift_match_numpy(spark, sf001):
    cleaned = spark.read.parquet(f"{sf001}/koi_cleaned.parquet").toPandas()
    found = {(r.feature_a, r.feature_b): r.correlation for r in monitoring_jobs.feature_correlations(spark, sf001).collect()}
    assert len(found) == 378 and found["koi_score", "koi_eccen"] is None
    for pair in (("koi_score", "koi_ror_min"), ("koi_ror", "koi_ror_max")):
        assert found[pair] == pytest.approx(np.corrcoef(cleaned[pair[0]], cleaned[pair[1]])[0, 1], abs=1e-9)
    arrivals = spark.read.parquet(f"{sf001}/koi_arrivals.parquet").toPandas().drop_duplicates("rowid").fillna(0)
    drift = {r.feature: r for r in monitoring_jobs.feature_drift_report(spark, sf001).collect()}
    assert len(drift) == 28 and drift["koi_eccen"].mean_shift is None
    assert drift["koi_prad"].arrivals_mean == pytest.approx(arrivals.koi_prad.mean())
    assert drift["koi_ror_max"].arrivals_stddev == pytest.approx((arrivals.koi_ror + arrivals.koi_ror_err1).std())


def test_label_separation_matches_single_columns(spark, sf001):
    found = {r.column: r.auc for r in monitoring_jobs.label_separation_per_column(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/koi_cumulative.parquet").toPandas()
    rows = rows[rows.koi_disposition != "CANDIDATE"]
    positive = (rows.koi_disposition == "FALSE POSITIVE").to_numpy()
    for name in ("koi_fpflag_nt", "koi_prad", "koi_longp"):
        values = rows[name].fillna(0).to_numpy(float)
        a, b = values[positive][:, None], values[~positive][None, :]
        assert found[name] == pytest.approx(((a > b) + 0.5 * (a == b)).mean())


def test_small_deviations_and_missing_classes(spark):
    folder = new_run_dir(spark, "small-tables")
    rows = [(i, 5.0 + 1e-9 * (i % 7), float(i), 1.0, "CONFIRMED") for i in range(50)]
    spark.createDataFrame(rows, "rowid int, a double, b double, c double, koi_disposition string").write.parquet(f"{folder}/koi_cleaned.parquet")
    found = {(r.feature_a, r.feature_b): r.correlation for r in monitoring_jobs.feature_correlations(spark, folder).collect()}
    assert found["a", "b"] == pytest.approx(np.corrcoef([i % 7 for i in range(50)], range(50))[0, 1], abs=1e-4)
    assert found["a", "c"] is None and found["b", "c"] is None
    for name, kept in (("one-class", 50), ("empty", 0)):
        spark.createDataFrame(rows, "rowid int, a double, b double, c double, koi_disposition string").limit(kept).write.parquet(f"{folder}/{name}/koi_cumulative.parquet")
        areas = monitoring_jobs.label_separation_per_column(spark, f"{folder}/{name}").collect()
        assert {(r.column, r.auc) for r in areas} == {("a", None), ("b", None), ("c", None)}


def test_exact_quantiles(spark):
    values = {"a": [7, 7, 7, -90, 1_000_000, 3], None: [5], "b": list(range(0, 5000, 3)), "none": [None]}
    rows = spark.createDataFrame([(g, v) for g, own in values.items() for v in own], "g string, v long")
    shares = {"low": 0.0, "mid": 0.5, "high": 0.99}
    got = {r.g: (r.low, r.mid, r.high) for r in exact_quantiles(rows, ["g"], "v", shares, 100).collect()}
    del values["none"]
    assert got == {g: tuple(sorted(own)[max(0, int(np.ceil(q * len(own))) - 1)] for q in shares.values()) for g, own in values.items()}


def test_repaired_labels(spark):
    given = [" false  positive ", "Candidate", "CONFIRMED", "maybe", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "rowid int, koi_disposition string")
    once = monitoring_jobs.repair_labels(rows)
    got = [(r.koi_disposition, r.repaired) for r in once.orderBy("rowid").collect()]
    assert got == [("FALSE POSITIVE", True), ("CANDIDATE", True), ("CONFIRMED", False), (None, False), (None, False), (None, False)]
    again = monitoring_jobs.repair_labels(once)
    assert [r[0] for r in again.orderBy("rowid").select("koi_disposition").collect()] == [g[0] for g in got]


def test_text_with_line_breaks(spark):
    rows = spark.createDataFrame([(1, "a\nb"), (2, 'c "d", e')], "n int, t string")
    out = new_run_dir(spark, "line-breaks")
    with pytest.raises(Exception, match="line break"):
        write_csv(rows, f"{out}/refused")
    write_csv(rows, f"{out}/allowed", allow_line_breaks=True)
    assert sorted(map(tuple, read_csv(spark, f"{out}/allowed", multi_line=True).collect())) == [(1, "a\nb"), (2, 'c "d", e')]


def test_estimates_count_empty_text(spark):
    rows = spark.createDataFrame([("", ""), ("", "a"), (None, None)], "x string, y string")
    assert {r.column: r.approx_distinct for r in approx_cardinality(rows).collect()} == {"x": 1, "y": 2}


def test_duplicate_report_reads_once(spark, sf001):
    rows = spark.createDataFrame([(1, None, float("nan")), (1, "", float("nan")), (2, "a", 0.0), (2, "a", -0.0), (3, "x", 1.0)], "k int, t string, v double")
    report = key_duplicate_report(rows, "k")
    assert sorted(map(tuple, report.collect())) == [(1, 2, 2, True), (2, 2, 1, False)]
    plan = key_duplicate_report(spark.read.parquet(f"{sf001}/koi_cumulative.parquet"), "rowid")._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan ==") :]
    assert physical.count("FileScan") == 1 and "Join" not in physical


def test_area_needs_no_join(spark, sf001):
    scored = spark.read.parquet(f"{sf001}/koi_cleaned.parquet").select("koi_score", (F.col("koi_ror") > 0.05).cast("int").alias("label"))
    plan = area_under_roc(scored, "koi_score", "label", group_cols=["label"])._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan ==") :]
    assert physical.count("FileScan") == 1 and "Join" not in physical


def test_random_split_covers_every_row(spark, sf001):
    rows = spark.range(20_000)
    split = random_split(rows, 0.1, seed=3)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == 20_000 and abs(counts["test"] - 2000) < 200
    assert split.exceptAll(random_split(rows, 0.1, seed=3)).count() == 0
    assert model_jobs.random_train_test_split(spark, sf001).count() == spark.read.parquet(f"{sf001}/koi_cleaned.parquet").count()


def test_few_copies_are_cached_while_tuning(spark):
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(400).select(F.rand(1).alias("x"), F.rand(2).alias("y"), (F.rand(3) > 0.5).cast("double").alias("label"))
    scaled = VectorAssembler(inputCols=["x", "y"], outputCol="scaled").transform(rows).persist()
    scaled.count()
    import threading

    most, done = [0], threading.Event()

    def watch():
        while not done.wait(0.02):
            most[0] = max(most[0], spark.sparkContext._jsc.getPersistentRDDs().size() - before)

    before = spark.sparkContext._jsc.getPersistentRDDs().size() - 1
    watcher = threading.Thread(target=watch)
    watcher.start()
    fit_grid(scaled, [0.1, 0.01, 0.001, 0.0001, 0.00001])
    done.set()
    watcher.join()
    scaled.unpersist()
    assert 1 <= most[0] <= 3
