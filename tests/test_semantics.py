"""Edge cases of the cleaning, profiling and feature operators, on small tables built here."""

import math
import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from transitlab.functions.expressions import hash_split_value
from transitlab.operators.cleaning import (
    add_error_bounds,
    constant_columns,
    drop_constant_columns,
    exclude_value,
    fill_numeric_nulls,
    join_on_key,
)
from transitlab.operators.evaluation import _sums_of_sorted, approx_area_under_roc, area_under_roc
from transitlab.operators.features import densify_vectors, feature_arrays, fit_scaler, validate_features
from transitlab.operators.profiling import (
    approx_cardinality,
    column_cardinality,
    describe_columns,
    distinct_count,
    key_duplicate_report,
    profile_columns,
)
from transitlab.operators.projection import drop_columns, select_by_position
from transitlab.operators.training import penalty_grid


def test_exclude_keeps_nulls_and_variants(spark):
    df = spark.createDataFrame(
        [("CANDIDATE",), ("CONFIRMED",), (None,), ("CANDIDATE ",), ("candidate",)], "d string"
    )
    kept = [r.d for r in exclude_value(df, "d", "CANDIDATE").collect()]
    assert sorted(kept, key=str) == sorted(["CONFIRMED", None, "CANDIDATE ", "candidate"], key=str)


def test_exclude_is_pushed_to_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("CANDIDATE", 1)], "d string, x int").write.parquet(path)
    plan = exclude_value(spark.read.parquet(path), "d", "CANDIDATE")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "d" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_constant_rules_null_nan_and_negative_zero(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(7, None, nan, 0.0, 0, "a"), (7, None, nan, -0.0, None, "a")],
        "a int, b string, c double, d double, e int, f string",
    )
    assert constant_columns(df) == ["a", "b", "c", "d", "f"]
    counts = {r["column"]: r["n_distinct"] for r in column_cardinality(df).collect()}
    assert counts == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 2, "f": 1}
    assert [r.n_distinct for r in distinct_count(df, "e").collect()] == [2]
    assert drop_constant_columns(df, protect=["a"]).columns == ["a", "e"]


def test_empty_table_keeps_every_column(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert drop_constant_columns(df).columns == ["a", "b"]
    rows = {r["column"]: (r["n_distinct"], r["is_constant"]) for r in profile_columns(df).collect()}
    assert rows == {"a": (0, False), "b": (0, False)}
    assert distinct_count(df, "a").first()["n_distinct"] == 0


def test_fill_numeric_keeps_types_and_text_nulls(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)], "x double, y double, n int, s string")
    out = fill_numeric_nulls(df)
    assert out.dtypes == df.dtypes
    assert out.first().asDict() == {"x": 0.0, "y": 0.0, "n": 0, "s": None}


def test_join_multiplies_repeated_keys_and_drops_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k int, f string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, l string")
    out = join_on_key(left, right, "k")
    assert out.columns == ["k", "f", "l"]
    assert out.count() == 4


def test_error_bounds_add_signed_errors(spark):
    df = spark.createDataFrame([(0.5, 0.25, -0.25), (0.5, None, -0.25)], "v double, hi double, lo double")
    rows = add_error_bounds(df, "v", "hi", "lo").collect()
    assert (rows[0]["v_max"], rows[0]["v_min"]) == (0.75, 0.25)
    assert rows[1]["v_max"] is None and rows[1]["v_min"] == 0.25


def test_positions_and_unknown_drops(spark):
    df = spark.createDataFrame([tuple(range(25))], ", ".join(f"c{i} int" for i in range(25)))
    assert select_by_position(df, 9, 19).columns == [f"c{i}" for i in range(9, 19)]
    with pytest.raises(ValueError):
        select_by_position(df.select(*[f"c{i}" for i in range(9)]), 9, 19)
    assert drop_columns(df, ["c0", "c0", "nope"]).columns == [f"c{i}" for i in range(1, 25)]


def test_describe_reports_text_and_numbers(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", float("nan")), (None, 3.0)], "t string, x double")
    rows = {r["column"]: r for r in describe_columns(df, ["t", "x"]).collect()}
    assert rows["t"]["count"] == 2 and rows["t"]["mean"] is None and (rows["t"]["min"], rows["t"]["max"]) == ("a", "b")
    assert rows["x"]["count"] == 3 and math.isnan(rows["x"]["mean"]) and rows["x"]["max"] == "NaN"


def test_duplicate_report_compares_whole_rows(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, nan, None), (1, nan, None), (2, 1.0, "a"), (2, 2.0, "a"), (3, 1.0, "z")], "k int, x double, s string"
    )
    rows = {r["k"]: (r["n_rows"], r["n_versions"], r["conflicting"]) for r in key_duplicate_report(df, "k").collect()}
    assert rows == {1: (2, 1, False), 2: (2, 2, True)}


def test_approx_cardinality_is_close(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("a"), F.lit(None).cast("string").alias("b"))
    got = {r["column"]: r["approx_distinct"] for r in approx_cardinality(df).collect()}
    assert abs(got["a"] - 5000) / 5000 < 0.05 and got["b"] == 0


def test_feature_validation_names_offenders(spark):
    df = spark.createDataFrame([(1, "x", 1.0, None, "CONFIRMED")], "k int, s string, a double, b double, d string")
    with pytest.raises(ValueError, match="s"):
        validate_features(df, ["s", "a"])
    with pytest.raises(ValueError, match="b"):
        feature_arrays(df.drop("s"), "k", "d")
    nan_df = spark.createDataFrame([(1, float("nan"), "CONFIRMED")], "k int, a double, d string")
    with pytest.raises(ValueError, match="a"):
        validate_features(nan_df, ["a"])


def test_sparse_vectors_scale_and_densify(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.sparse(3, {0: 1.0, 2: 5.0}),), (Vectors.sparse(3, {0: 3.0, 2: 5.0}),)], ["features"])
    dense = densify_vectors(df, "features").collect()
    assert [list(r.features.toArray()) for r in dense] == [[1.0, 0.0, 5.0], [3.0, 0.0, 5.0]]
    scaled = fit_scaler(df).transform(df).collect()
    got = [list(r.scaled.toArray()) for r in scaled]
    assert got[0][0] == pytest.approx(-0.7071, abs=1e-4) and got[1][0] == pytest.approx(0.7071, abs=1e-4)
    assert got[0][1:] == [0.0, 0.0]


def test_hash_split_is_stable_and_layout_free(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "rowid")
    a = {r.rowid: r.u for r in df.select("rowid", hash_split_value("rowid", 12345).alias("u")).collect()}
    b = {r.rowid: r.u for r in df.repartition(7).select("rowid", hash_split_value("rowid", 12345).alias("u")).collect()}
    assert a == b and all(0 <= u < 1 for u in a.values())
    assert 0.05 < sum(u >= 0.9 for u in a.values()) / len(a) < 0.15


def test_penalty_grid():
    assert penalty_grid(None) == penalty_grid([]) and len(penalty_grid(None)) == 13
    assert penalty_grid(None)[0] == pytest.approx(1e-6) and penalty_grid(None)[-1] == 1.0
    assert penalty_grid([0.0, 0.1]) == [0.0, 0.1]
    with pytest.raises(ValueError):
        penalty_grid([-1.0])


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_area_under_roc_matches_pair_counting(spark):
    import random

    rng = random.Random(7)
    rows = [(float(rng.randint(0, 40)), float(rng.random() < 0.4), i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "s double, y double, g int")
    got = area_under_roc(df, "s", "y", num_buckets=16).first()["auc"]
    assert got == pytest.approx(_brute_auc([r[0] for r in rows], [r[1] for r in rows]), abs=1e-12)
    by_group = {r["g"]: r["auc"] for r in area_under_roc(df, "s", "y", group_cols=["g"], num_buckets=16).collect()}
    for g in range(3):
        sub = [r for r in rows if r[2] == g]
        assert by_group[g] == pytest.approx(_brute_auc([r[0] for r in sub], [r[1] for r in sub]), abs=1e-12)
    approx = approx_area_under_roc(df, "s", "y").first()["auc"]
    assert abs(approx - got) / got < 0.002


def test_area_under_roc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "s double, y double")
    assert area_under_roc(df, "s", "y").first()["auc"] is None
    assert approx_area_under_roc(df, "s", "y").first()["auc"] is None
    empty = spark.createDataFrame([], "s double, y double")
    assert area_under_roc(empty, "s", "y").collect()[0]["auc"] is None


def test_area_under_roc_reads_the_scores_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    df = spark.range(1000).selectExpr("cast(id as double) s", "cast(id % 2 as double) y", "if(id % 3 = 0, null, 'g') g")
    areas = area_under_roc(df.mapInArrow(counted, df.schema), "s", "y", group_cols=["g"]).collect()
    assert read.value == 1000
    for group in (None, "g"):
        sub = [i for i in range(1000) if (i % 3 == 0) == (group is None)]
        assert dict(areas)[group] == pytest.approx(_brute_auc(sub, [i % 2 for i in sub]), abs=1e-12)


def test_area_under_roc_runs_where_the_package_is_not_installed(tmp_path):
    code = cloudpickle.dumps(_sums_of_sorted(["g"]))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", "import pickle, sys; pickle.load(sys.stdin.buffer)"], input=code, cwd=tmp_path, env=env, check=True)


def test_area_under_roc_ranks_nan_highest(spark):
    df = spark.createDataFrame([(math.nan, 1.0), (math.inf, 0.0), (-0.0, 1.0), (0.0, 0.0), (None, 1.0)], "s double, y double")
    assert area_under_roc(df, "s", "y").first()["auc"] == (2 + 0.5) / 4


def test_constant_columns_of_every_type(spark):
    same = "timestamp'2020-10-25 01:30:00' t, date'2020-01-01' d, 1.5BD n, cast('nan' as float) f, X'00ff' b, array(1) a, null z, 'x' s"
    df = spark.range(20).selectExpr("id", "if(id = 7, null, 1) gap", "if(id = 7, -0.0D, 0.0D) zero", *same.split(", "))
    assert constant_columns(df) == ["zero", "t", "d", "n", "f", "b", "a", "z", "s"]
    assert constant_columns(df.limit(0)) == []
