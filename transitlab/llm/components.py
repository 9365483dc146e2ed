"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm.tables import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with ``m``, the smallest of u and its neighbours.

    The smallest is an aggregate joined back, so the edges of a hub are not gathered.
    """
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``(node, root)``.

    ``edges`` has the bigint columns ``u`` and ``v``; root is the component's smallest node
    and has no row of its own. Large-star and small-star steps alternate: the first links a
    node's larger neighbours, the second its smaller ones, to the smallest. Both keep the
    components, and the number of rounds grows with the logarithm of their size. Every round
    is written to shared storage. Loops, nulls and repeated edges change nothing.
    """
    current = written(edges.where("u <> v").select("u", "v").distinct(), "component-edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = tuple(state)
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
        small = _to_smallest(down)
        star = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v")
        current = written(star.distinct(), "component-edges")
