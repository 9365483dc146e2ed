"""Looking back in time, positions on the sky and table changes, against brute force on made-up rows."""

import math
import random
from collections import Counter

import pytest

from transitlab.operators import sky
from transitlab.operators.changes import table_changes
from transitlab.operators.timelines import as_of_join, with_previous


@pytest.fixture
def many_ranges(spark):
    """Cut even small tables into many ranges."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    yield
    for key, value in saved.items():
        spark.conf.set(key, value)


def test_busy_keys_span_ranges(spark, many_ranges):
    rng = random.Random(1)
    rows = [(rng.choice(["busy", "busy", "busy", "calm", None]), t, rng.choice([None, None, None, t])) for t in rng.sample(range(10_000), 900)]
    table = spark.createDataFrame(rows, "k string, t long, v long")
    got = with_previous(table, "k", ["t"], table.v).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.previous == max((v for k, t, v in rows if k == r.k and t < r.t and v is not None), default=None)


def test_as_of_join_takes_the_latest_earlier_row(spark, many_ranges):
    rng = random.Random(2)
    events = {(rng.choice("aab"), rng.randrange(300)): i for i in range(400)}
    left = [(rng.choice(["a", "a", "b", "c", None]), rng.randrange(-5, 320), i) for i in range(300)] + [("a", 50, 1000)] * 3
    right = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()], "k string, since long, v long")
    got = as_of_join(spark.createDataFrame(left, "k string, at long, i long"), right, "k", "at", "since").collect()
    assert Counter((r.k, r.at, r.i) for r in got) == Counter(left)
    for r in got:
        since = max((t for k, t in events if k == r.k and t <= r.at), default=None)
        assert (r.since, r.v) == (since, events.get((r.k, since)))


@pytest.mark.parametrize("crowd", [8, 0.01])
def test_nearest_positions(spark, monkeypatch, crowd):
    monkeypatch.setattr(sky, "CROWD", crowd)  # a small one makes the search begin with small cells
    rng = random.Random(3)
    near = [(0.005, 0.0), (359.99, 0.03), (120.0, 89.99), (300.0, 89.98), (45.0, -89.995), (180.0, 40.0)]
    around = [(ra + rng.gauss(0, 0.05), dec + rng.gauss(0, 0.05)) for ra, dec in near for _ in range(25)]
    places = [(i % 40, ra % 360, min(90.0, max(-90.0, dec))) for i, (ra, dec) in enumerate(around)] + [(99, 10.0, math.nan), (7, 180.0, 40.0), (3, 180.0, 40.0)]
    points = [(i, (ra + rng.gauss(0, 0.05)) % 360, dec) for i, (ra, dec) in enumerate(near * 12)] + [(500, math.nan, 0.0), (501, 10.0, 10.0), (502, 180.0, 40.0)]

    def unit(ra, dec):
        ra, dec = math.radians(ra), math.radians(dec)
        return math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec)

    def apart(a, b):
        return math.degrees(2 * math.asin(math.dist(unit(*a), unit(*b)) / 2))

    expected = {}
    for point, *at in points:
        matches = [(round(apart(at, where), 9), place) for place, *where in places if not math.isnan(at[0] + where[1])]
        if (best := min(matches, default=(9, 0)))[0] <= 0.1:
            expected[point] = best
    found = sky.nearest_positions(spark.createDataFrame(points, "point int, ra double, dec double"), spark.createDataFrame(places, "place int, ra double, dec double"), 0.1)
    got = {r.point: (round(r.separation_deg, 9), r.place) for r in found.collect()}
    assert got == expected and got[502] == (0.0, 3)


def test_changes_of_repeated_rows(spark):
    nan = float("nan")
    before = [(1, "a", nan), (1, "a", nan), (2, "b", 0.0), (3, None, 1.0), (4, "x", 1.0), (4, "y", 2.0), (None, "n", 1.0), (6, "same", nan)]
    after = [(1, "a", nan), (2, "b", -0.0), (3, "", 1.0), (4, "x", 2.0), (4, "y", 1.0), (5, "new", 1.0), (6, "same", nan)]
    schema = "k int, `te.xt` string, v double"
    got = table_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "k").collect()
    assert {(r.k, r.change, r.n_removed, r.n_added, tuple(r.changed_columns)) for r in got} == {
        (1, "changed", 1, 0, ("k", "te.xt", "v")),
        (3, "changed", 1, 1, ("te.xt",)),
        (4, "changed", 2, 2, ()),  # the same values, differently combined
        (5, "added", 0, 1, ("k", "te.xt", "v")),
        (None, "removed", 1, 0, ("k", "te.xt", "v")),
    }
