"""Matching of positions on the sky."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.sources.parquet import staged

#: Positions that a cell should hold on average.
CROWD = 8


def separation_deg(ra: Column, dec: Column, other_ra: Column, other_dec: Column) -> Column:
    """The great-circle angle between two positions, all in degrees; exact for small angles too."""
    a, b = F.radians(dec), F.radians(other_dec)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(ra - other_ra) / 2), 2)
    return F.degrees(2 * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def _cells(df: DataFrame, side: float, reach: float, ra: str = "ra", dec: str = "dec") -> DataFrame:
    """``df`` with ``_x``, ``_y``, ``_z``: the cells of space within ``reach`` of each position on the unit sphere.

    In space there are neither poles nor a place where right ascension starts again. A position
    lies in one cell, and with a reach of up to half a side it touches at most eight.
    """
    lon, lat = F.radians(ra), F.radians(dec)
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    for name, place in axes.items():
        low, high = (F.floor((place + d) / side) for d in (-reach, reach))
        df = df.withColumn(name, F.explode(F.sequence(low, high)) if reach else low)
    return df


def nearest_positions(points: DataFrame, places: DataFrame, limit_deg: float) -> DataFrame:
    """For each point the nearest place within ``limit_deg``: ``point``, ``place``, ``separation_deg``.

    ``points`` has ``point``, ``ra`` and ``dec``, ``places`` has ``place``, ``ra`` and ``dec``, in degrees. A place may have
    several positions; of places at equal angles the least is taken. Points without a place in reach
    give no row, and neither do positions that are null or NaN.

    Only points and places in neighbouring cells are compared. Where places stand close together, the
    search begins with smaller cells, and goes on to larger ones with the points that found nothing.
    """
    known = "NOT isnan(ra) AND NOT isnan(dec)"
    places = staged(places.where(known).distinct().withColumnsRenamed({"ra": "_ra", "dec": "_dec"}), "sky-places")
    left = points.where(known)
    occupied = _cells(places, _side(limit_deg), 0.0, "_ra", "_dec").groupBy("_x", "_y", "_z").count().agg(F.avg("count")).first()[0] or 1.0
    # a quarter of the angle has a sixteenth of the places
    steps = max(0, math.ceil(math.log(occupied / CROWD, 16)))
    found = None
    for step in range(steps, -1, -1):
        angle = limit_deg / 4**step
        side = _side(angle)
        near = _cells(left, side, side / 2).join(_cells(places, side, 0.0, "_ra", "_dec"), ["_x", "_y", "_z"])
        apart = separation_deg(F.col("ra"), F.col("dec"), F.col("_ra"), F.col("_dec"))
        near = near.select("point", F.struct(apart.alias("apart"), F.col("place")).alias("match")).where(F.col("match.apart") <= angle)
        best = staged(near.groupBy("point").agg(F.min("match").alias("match")), "sky-matches")
        found = best if found is None else found.unionByName(best)
        left = left.join(best, "point", "left_anti")
    return found.select("point", F.col("match.place").alias("place"), F.col("match.apart").alias("separation_deg"))


def _side(angle: float) -> float:
    """The side of cells of which positions up to ``angle`` degrees apart are neighbours."""
    return 4 * math.sin(math.radians(min(angle, 180.0)) / 2) * (1 + 1e-9) + 1e-12
