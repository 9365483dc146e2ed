"""Nearest neighbours against all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import scale_dir
from transitlab.operators import neighbours
from transitlab.operators.neighbours import nearest_neighbours
from transitlab.plans.star_jobs import unusual_candidates


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unusual_candidates_against_all_pairs(spark, scale):
    cleaned = spark.read.parquet(f"{scale_dir(scale)}/koi_cleaned.parquet").columns
    table = spark.read.parquet(f"{scale_dir(scale)}/koi_cumulative.parquet").toPandas()
    table["koi_ror_max"] = table.koi_ror.fillna(0) + table.koi_ror_err1.fillna(0)
    table["koi_ror_min"] = table.koi_ror.fillna(0) + table.koi_ror_err2.fillna(0)
    values = table[[c for c in cleaned if c not in ("rowid", "koi_disposition")]].astype(float).fillna(0).to_numpy()
    decided = table.koi_disposition.isin(["CONFIRMED", "FALSE POSITIVE"]).to_numpy()
    deviation = values[decided].std(axis=0, ddof=1)
    values = values[:, deviation > 0] / deviation[deviation > 0]
    keys = table.rowid.to_numpy()
    best, distance = {}, {}
    for key, row in zip(keys[table.koi_disposition == "CANDIDATE"], values[table.koi_disposition == "CANDIDATE"]):
        apart = np.sqrt(((values[decided] - row) ** 2).sum(axis=1))
        for other, d in zip(keys[decided], apart):
            if other != key:
                distance[key, other] = min(d, distance.get((key, other), np.inf))
        best[key] = min(best.get(key, np.inf), apart[keys[decided] != key].min())
    got = {r.rowid: r for r in unusual_candidates(spark, scale_dir(scale)).collect()}
    assert set(got) == set(best)
    assert all(r.distance == pytest.approx(distance[key, r.nearest_rowid], abs=1e-9) for key, r in got.items())
    assert np.mean([r.distance <= best[key] + 1e-9 for key, r in got.items()]) >= 0.95


def test_few_rows(spark):
    rows = spark.createDataFrame([(1, [0.0, 0.0]), (1, [5.0, 0.0]), (2, [9.0, 9.0])], "key int, `values` array<double>")
    known = spark.createDataFrame([(1, [0.0, 0.0]), (3, [0.0, 3.0]), (3, [5.0, 1.0]), (4, [4.0, 0.0])], rows.schema)
    assert sorted(map(tuple, nearest_neighbours(rows, known).collect())) == [(1, 3, 1.0), (2, 3, pytest.approx(80**0.5))]
    assert nearest_neighbours(rows, known.limit(0)).count() == nearest_neighbours(rows.limit(0), known).count() == 0


def test_a_cell_hands_on_one_neighbour_for_each_row():
    numbers = np.random.default_rng(4)
    asked, known = numbers.integers(0, 6, (1500, 4)).astype(float), numbers.integers(0, 6, (5000, 4)).astype(float)
    keys = numbers.permutation(5000)
    table = lambda names, values: pa.table({"key": names, "values": pa.array(list(values), pa.list_(pa.float32()))})
    found = neighbours._cell_search()(table(np.arange(1500), asked), table(keys, known)).to_pylist()
    assert [r["key"] for r in found] == list(range(1500))
    for r in found:
        apart = ((known - asked[r["key"]]) ** 2).sum(axis=1)
        apart[keys == r["key"]] = np.inf
        assert r["nearest"] == keys[apart == apart.min()].min() and r["distance"] == pytest.approx(apart.min() ** 0.5)


def test_divided_cells_give_the_same_neighbours(spark, monkeypatch):
    rows = spark.range(300).selectExpr("id AS key", "array(rand(1), rand(2)) AS `values`").persist()
    known = spark.range(200, 700).selectExpr("id AS key", "array(rand(3), rand(4)) AS `values`").persist()
    whole = sorted(map(tuple, nearest_neighbours(rows, known, cells=99).collect()))
    monkeypatch.setattr(neighbours, "PART", 7)
    assert len(whole) == 300 and sorted(map(tuple, nearest_neighbours(rows, known, cells=99).collect())) == whole
