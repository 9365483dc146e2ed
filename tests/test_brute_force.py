"""Profiling and feature jobs without a SQL statement, against per-column brute-force queries."""

import math

import pytest

from tests.helpers import assert_same_rows, duck, rows_of_spark, scale_dir
from transitlab.plans import model_jobs as mj
from transitlab.plans import profile_jobs as pj

DOUBLE_TYPES = ("DOUBLE", "FLOAT")
NUMERIC_TYPES = ("DOUBLE", "FLOAT", "INTEGER", "BIGINT", "SMALLINT", "TINYINT")


def _columns(con, table):
    return [(r[0], r[1]) for r in con.sql(f"DESCRIBE SELECT * FROM {table}").fetchall()]


def _distinct_with_null(name, typ):
    value = f"CASE WHEN \"{name}\" = 0 THEN 0.0 ELSE \"{name}\" END" if typ in DOUBLE_TYPES else f'"{name}"'
    return f"count(DISTINCT {value}) + max(CASE WHEN \"{name}\" IS NULL THEN 1 ELSE 0 END)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_counts_every_column(spark, scale):
    data_dir = scale_dir(scale)
    con = duck(data_dir)
    got = {r["column"]: r for r in pj.profile_raw_catalogue(spark, data_dir).collect()}
    for i, (name, typ) in enumerate(_columns(con, "koi_cumulative")):
        n_rows, n_null, n_distinct = con.sql(
            f'SELECT count(*), count(*) - count("{name}"), {_distinct_with_null(name, typ)} FROM koi_cumulative'
        ).fetchall()[0]
        row = got[name]
        assert (row["position"], row["n_rows"], row["n_null"], row["n_distinct"]) == (i, n_rows, n_null, n_distinct), name
        assert row["is_constant"] == (n_distinct == 1)


def test_cleaned_cardinality_and_constants(spark):
    data_dir = scale_dir("sf0.01")
    con = duck(data_dir)
    got = {r["column"]: (r["n_distinct"], r["is_constant"]) for r in pj.cleaned_column_cardinality(spark, data_dir).collect()}
    for name, typ in _columns(con, "koi_cleaned"):
        n = con.sql(f"SELECT {_distinct_with_null(name, typ)} FROM koi_cleaned").fetchall()[0][0]
        assert got[name] == (n, n == 1), name
    assert got["koi_eccen"][1] is True


def test_constant_columns_after_filter(spark):
    data_dir = scale_dir("sf0.01")
    got = {r["column"]: (r["n_distinct"], r["dropped"]) for r in pj.constant_columns_after_filter(spark, data_dir).collect()}
    assert {c for c, (_, dropped) in got.items() if dropped} == {"koi_vet_stat", "koi_longp", "koi_ldm_coeff4"}
    con = duck(data_dir)
    decided = "(SELECT * FROM koi_cumulative WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE')"
    types = dict(_columns(con, "koi_cumulative"))
    for name, (n, _) in got.items():
        assert con.sql(f"SELECT {_distinct_with_null(name, types[name])} FROM {decided}").fetchall()[0][0] == n, name


def test_numeric_descriptions_and_scaler_statistics(spark):
    data_dir = scale_dir("sf0.01")
    con = duck(data_dir)
    numeric = [(n, t) for n, t in _columns(con, "koi_cleaned") if t in NUMERIC_TYPES and n != "rowid"]
    sql = " UNION ALL ".join(
        f"SELECT '{n}' AS \"column\", count(\"{n}\") AS count, avg(\"{n}\") AS mean, stddev_samp(\"{n}\") AS stddev, "
        f"CAST(min(\"{n}\") AS DOUBLE) AS min, CAST(max(\"{n}\") AS DOUBLE) AS max FROM koi_cleaned"
        for n, _ in numeric
    )
    want = [tuple(("n", float(v)) if isinstance(v, (int, float)) else ("s", v) for v in r) for r in con.sql(sql).fetchall()]
    assert_same_rows(rows_of_spark(pj.describe_cleaned_features(spark, data_dir)), want)
    stats = {r["feature"]: r for r in mj.cleaned_scaler_statistics(spark, data_dir).collect()}
    features = [n for n, _ in _columns(con, "koi_cleaned") if n not in ("rowid", "koi_disposition")]
    assert [stats[f]["position"] for f in features] == list(range(len(features)))
    for f in features:
        mean, sd = con.sql(f'SELECT avg("{f}"), stddev_samp("{f}") FROM koi_cleaned').fetchall()[0]
        assert stats[f]["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-12)
        assert stats[f]["stddev"] == pytest.approx(sd, rel=1e-9, abs=1e-12)


def test_standardized_features_match_formula(spark):
    data_dir = scale_dir("sf0.01")
    con = duck(data_dir)
    features = [n for n, _ in _columns(con, "koi_cleaned") if n not in ("rowid", "koi_disposition")]
    cols = ", ".join(
        f"CASE WHEN stddev_samp(\"{f}\") OVER () = 0 THEN 0.0 "
        f"ELSE (\"{f}\" - avg(\"{f}\") OVER ()) / stddev_samp(\"{f}\") OVER () END AS \"{f}\""
        for f in features
    )
    sql = (
        "SELECT rowid, CASE WHEN koi_disposition = 'FALSE POSITIVE' THEN 1.0 ELSE 0.0 END AS label, "
        f"{cols} FROM koi_cleaned"
    )
    result = mj.standardize_cleaned_features(spark, data_dir)
    assert result.columns == ["rowid", "label", *features]
    from tests.helpers import rows_of_duck

    assert_same_rows(rows_of_spark(result), rows_of_duck(con, sql), rel=1e-6)


def test_feature_validity(spark):
    data_dir = scale_dir("odd")
    con = duck(data_dir)
    ids = {"rowid", "kepid", "kepoi_name", "observed_at", "arrived_at"}
    got = {r["column"]: r for r in pj.feature_validity_report(spark, data_dir).collect()}
    for name, typ in _columns(con, "koi_arrivals"):
        if name in ids:
            continue
        nan = f'count(*) FILTER (WHERE isnan("{name}"))' if typ in DOUBLE_TYPES else "0"
        n_null, n_nan = con.sql(f'SELECT count(*) - count("{name}"), {nan} FROM koi_arrivals').fetchall()[0]
        row = got[name]
        assert (row["n_null"], row["n_nan"], row["usable"]) == (n_null, n_nan, n_null == 0 and n_nan == 0), name


def test_approximations_within_stated_error(spark):
    data_dir = scale_dir("sf0.01")
    con = duck(data_dir)
    got = {r["column"]: r["approx_distinct"] for r in pj.approx_column_cardinality(spark, data_dir).collect()}
    for name, typ in _columns(con, "koi_cumulative"):
        value = f"CASE WHEN \"{name}\" = 0 THEN 0.0 ELSE \"{name}\" END" if typ in DOUBLE_TYPES else f'"{name}"'
        exact = con.sql(f"SELECT count(DISTINCT {value}) FROM koi_cumulative").fetchall()[0][0]
        if exact <= 1:
            assert got[name] == exact, name
        else:
            assert abs(got[name] - exact) <= 0.05 * exact, name
    exact_auc = mj.area_under_roc_of_score(spark, data_dir).first()["auc"]
    approx_auc = mj.approx_area_under_roc_of_score(spark, data_dir).first()["auc"]
    assert abs(approx_auc - exact_auc) <= 0.002 * exact_auc and not math.isnan(exact_auc)
