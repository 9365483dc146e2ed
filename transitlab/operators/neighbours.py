"""Nearest neighbours among many rows with many features.

The known rows are divided into cells around centres, which k-means finds on a sample of bounded size.
A row is compared with the known rows of the few cells whose centres are nearest to it. Every known row
is in a cell, but a neighbour just beyond the searched cells is missed: the more cells are searched,
the fewer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.sources.parquet import staged

#: Known rows that k-means sees at most, about, and cells that it makes at most.
SAMPLE, MOST_CELLS = 100_000, 2048
#: Rows of a cell that one task compares at a time, about; larger cells are divided.
PART = 100_000


def _centres(known: DataFrame, seed: int) -> np.ndarray:
    rows = known.count()
    sample = known.sample(min(1.0, SAMPLE / max(1, rows)), seed).select(array_to_vector("values").alias("features"))
    cells = max(1, min(MOST_CELLS, math.isqrt(rows) // 2))
    if cells == 1:
        return np.zeros((1, len(known.first()["values"])))
    return np.array(KMeans(k=cells, seed=seed, maxIter=10, initSteps=1).fit(sample).clusterCenters())


def _in_cells(rows: DataFrame, centres: np.ndarray, cells: int) -> DataFrame:
    """``rows`` (``key``, ``values``) with ``cells``, the numbers of their nearest cells. Null keys have no neighbours."""
    sent = rows.sparkSession.sparkContext.broadcast(centres)
    sizes = (centres**2).sum(axis=1)

    @F.pandas_udf("array<int>")
    def nearest(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found = [np.zeros((0, cells), np.int32)]
            for at in range(0, len(part), 1024):
                apart = sizes - 2 * np.stack(part.iloc[at : at + 1024].to_numpy()) @ sent.value.T
                found.append(np.argpartition(apart, cells - 1, axis=1)[:, :cells].astype(np.int32))
            yield pd.Series(list(np.concatenate(found)))

    return rows.where("key IS NOT NULL").select("key", F.col("values").cast("array<float>").alias("values"), nearest("values").alias("cells"))


def _dealt(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` once for each of their cells, in one of its parts of ``own`` rows and beside every part of ``other`` rows."""
    placed = rows.select("key", "values", F.explode("cells").alias("cell")).join(F.broadcast(sizes), "cell")
    part = F.pmod(F.xxhash64("key", "values"), F.col(own)).alias(own)
    return placed.select("cell", part, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other), "key", "values")


def _cell_search() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The search in one cell. Tasks get it whole, so that they need not find this module."""

    def matrix(rows: pa.Table, middle: np.ndarray | float = 0.0) -> np.ndarray:
        values = rows["values"].combine_chunks()
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(float) - middle

    def nearest(asked: pa.Table, known: pa.Table) -> pa.Table:
        """For each row of ``asked`` the nearest of ``known`` with another key: ``key``, ``nearest``, ``distance``.

        Products of matrices find the rows that may be the nearest; only their distances are computed from the differences.
        """
        known = known.sort_by("key")
        middle = matrix(known).mean(axis=0) if len(known) else 0.0
        best, place = np.full(len(asked), np.inf), np.zeros(len(asked), np.int64)
        points, keys = matrix(asked, middle), asked["key"].to_numpy()
        for start in range(0, len(known), 4096):
            part = known.slice(start, 4096)
            others, names = matrix(part, middle), part["key"].to_numpy()
            sizes = (others**2).sum(axis=1)
            for at in range(0, len(asked), 1024):
                rows = points[at : at + 1024]
                own = (rows**2).sum(axis=1)
                apart = np.column_stack([-2 * rows, np.ones(len(rows))]) @ np.column_stack([others, sizes]).T
                first, last = (np.searchsorted(names, keys[at : at + 1024], side) for side in ("left", "right"))
                for i in np.flatnonzero(first < last):
                    apart[i, first[i] : last[i]] = np.inf
                unsure = 1e-12 * (own + sizes.max())
                near = np.minimum(apart.min(axis=1), best[at : at + 1024] - own) + unsure
                i, j = np.nonzero((apart <= near[:, None]) & (apart < np.inf))
                exact = np.concatenate([np.zeros(0), *(((rows[i[k : k + 65536]] - others[j[k : k + 65536]]) ** 2).sum(axis=1) for k in range(0, len(i), 65536))])
                order = np.lexsort((j, exact, i))
                i, j, exact = i[order], j[order], exact[order]
                i, leading = np.unique(i, return_index=True)
                nearer = exact[leading] < best[at + i]  # keys ascend, so of equally near ones the first stays
                best[at + i[nearer]], place[at + i[nearer]] = exact[leading][nearer], start + j[leading][nearer]
        found = np.flatnonzero(best < np.inf)
        return pa.table({"key": asked["key"].take(found), "nearest": known["key"].take(place[found]), "distance": np.sqrt(best[found])})

    return nearest


def nearest_neighbours(rows: DataFrame, known: DataFrame, cells: int = 12, seed: int = 1) -> DataFrame:
    """For each key of ``rows`` the key of the nearest known row, other than itself: ``key``, ``nearest``, ``distance``.

    Both tables have ``key`` and ``values``, an array of numbers of the same length everywhere. Keys may repeat; the
    distance of two keys is that of their nearest rows, and of equally near keys the least is taken. The distance
    given is always exact; values are compared as single-precision numbers before. Rows are compared with the known
    rows of ``cells`` cells, in tasks of bounded size that hand on one neighbour for each row. Keys for which
    these hold no other key are left out.
    """
    known = staged(known.distinct(), "known-rows")
    rows = staged(rows.distinct(), "asked-rows")
    if known.isEmpty() or rows.isEmpty():
        return rows.select("key", F.col("key").alias("nearest"), F.lit(0.0).alias("distance")).limit(0)
    centres = _centres(known, seed)
    asked = staged(_in_cells(rows, centres, min(cells, len(centres))), "asked-cells")
    others = staged(_in_cells(known, centres, 1), "known-cells")
    counts = [
        side.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / PART).alias(name))
        for side, name in ((asked, "asked_part"), (others, "known_part"))
    ]
    sizes = counts[0].join(counts[1], "cell")
    places = ["cell", "asked_part", "known_part"]
    pairs = _dealt(asked, sizes, "asked_part", "known_part").groupBy(places).cogroup(_dealt(others, sizes, "known_part", "asked_part").groupBy(places))
    kind = known.schema["key"].dataType.simpleString()
    near = pairs.applyInArrow(_cell_search(), f"key {rows.schema['key'].dataType.simpleString()}, nearest {kind}, distance double")
    best = near.groupBy("key").agg(F.min(F.struct("distance", "nearest")).alias("best"))
    best = staged(best.select("key", "best.nearest"), "neighbours")
    # other rows of the same two keys may be nearer still
    exact = best.join(rows, "key").join(known.select(F.col("key").alias("nearest"), F.col("values").alias("_values")), "nearest")
    distance = F.sqrt(sum((F.pow(F.col("values")[i] - F.col("_values")[i], 2) for i in range(centres.shape[1])), F.lit(0.0)))
    return exact.groupBy("key", "nearest").agg(F.min(distance).alias("distance"))
