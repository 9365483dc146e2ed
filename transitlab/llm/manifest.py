"""A Merkle manifest: one digest that vouches for every row of a dataset.

Rows are the leaves. Within a group (a source), 16 neighbouring digests at a time are hashed into
their parent until one is left; the groups' digests are folded in the same way into the root. With
its siblings on the way up, a single row can be checked against the root without any other row.

A parent keeps a copy of its hash state from before each child. To try other content for a child,
that state goes on with the new digest and the siblings to its right; those to its left are never
hashed again. Subtrees of several levels are built in one task each, so that neither a large group
nor the whole tree is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.llm.ordering import numbered
from transitlab.llm.streams import map_groups
from transitlab.llm.tables import quoted, written

#: Children of a parent.
RUN = 16

PATH = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and the value, or "-" for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Parent:
    """A node with the digests of its children and the hash state from before each of them."""

    def __init__(self, children: list[str]):
        self.children = children
        self.states = []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.siblings = [("".join(children[:i]), "".join(children[i + 1 :])) for i in range(len(children))]

    def fold(self, slot: int, digest: str) -> str:
        """This node's digest if the child in ``slot`` had another one."""
        return resume(self.states[slot], digest, self.siblings[slot][1])


def resume(state, digest: str, after: str) -> str:
    state = state.copy()
    state.update((digest + after).encode())
    return state.hexdigest()


def grow(digests: list[str], levels: int) -> tuple[list[list[Parent]], str]:
    """The parents on ``levels`` levels above the digests, lowest first, and the digest at the top."""
    tree = []
    for _ in range(levels):
        tree.append([Parent(digests[i : i + RUN]) for i in range(0, len(digests), RUN)])
        digests = [parent.digest for parent in tree[-1]]
    return tree, digests[0]


def _levels(size: int, most: int) -> int:
    """Levels above ``size`` nodes up to a single one, ``most`` at most."""
    return next(n for n in range(most + 1) if n == most or RUN**n >= size)


def _subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("subtree", F.expr(f"place div {RUN**levels}"))


def _rise(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes ``levels`` levels above ``nodes`` (``tree``, ``place``, ``size``, ``digest``), with the same columns."""

    def read(own: Iterator[tuple]) -> Iterator[tuple]:
        rows = list(own)
        tree, subtree, _, size, _ = rows[0]
        yield tree, subtree, -(-size // RUN**levels), grow([row[4] for row in rows], _levels(size, levels))[1]

    chosen = _subtrees(nodes, levels).select("tree", "subtree", "place", "size", "digest")
    return map_groups(chosen, ["tree", "subtree"], ["place"], read, nodes.select("tree", "place", "size", "digest").schema)


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``path`` from each to the root, and the root that its ``received`` digest folds into.

    ``above`` has the path of every subtree's top: ``tree``, ``subtree``, ``top`` (the tree's own digest), ``path``.
    """

    def read(own: Iterator[tuple]) -> Iterator[tuple]:
        *_, top, upper = next(own)  # the path comes before the nodes
        rows = list(own)
        resumed = [(sha256(step["before"].encode()), step["after"]) for step in upper]
        parents = grow([row[4] for row in rows], _levels(rows[0][3], levels))[0]
        for at, (tree, _, place, size, digest, key, received, *_) in enumerate(rows):
            path, folded = [], received
            for level in parents:
                at, slot = divmod(at, RUN)
                before, after = level[at].siblings[slot]
                path.append({"before": before, "after": after})
                folded = folded and level[at].fold(slot, folded)
            for state, after in resumed:
                folded = folded and resume(state, folded, after)
            yield tree, place, digest, key, top, path + upper, folded

    columns = ["tree", "subtree", "place", "size", "digest", "key", "received", "top", "path"]
    rows = _subtrees(nodes, levels).unionByName(above.withColumn("place", F.lit(-1).cast("bigint")), allowMissingColumns=True)
    schema = T.StructType([*nodes.select("tree", "place", "digest", "key").schema]).add("top", "string").add("path", PATH).add("folded", "string")
    return map_groups(rows.select(*columns), ["tree", "subtree"], ["place"], read, schema)


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes at the top of every tier of subtrees above them, until each tree has one left."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = [nodes]
    while largest > 1:
        tiers.append(written(_rise(tiers[-1], levels), "manifest-nodes"))
        largest = -(-largest // RUN**levels)
    return tiers


def _located(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest tier's nodes with their paths; ``tops`` has the path of every tree: ``tree``, ``top``, ``path``."""
    above = tops.select("tree", F.lit(0).cast("bigint").alias("subtree"), "top", "path")
    for tier in reversed(tiers[1:-1]):
        inner = tier.withColumns({"key": F.lit(None).cast("string"), "received": F.lit(None).cast("string")})
        found = _descend(inner, above, levels)
        above = written(found.select("tree", F.col("place").alias("subtree"), "top", "path"), "manifest-paths")
    return _descend(tiers[0], above, levels)


def dataset_manifest(
    rows: DataFrame,
    columns: list[str],
    key: str = "doc_id",
    group: str = "source",
    received: dict[str, str] | None = None,
    levels: int = 3,
) -> DataFrame:
    """The manifest entry of every row: ``key``, ``leaf``, ``subroot``, ``root``, ``path``, ``folded_root``, ``verified``.

    A leaf is the digest of the row's ``columns``. Leaves are ordered by key and digest within their
    group, groups by name, nulls first. ``path`` lists the siblings to the left and right on each
    level up to the root: hashing before, digest and after together, level by level, gives the root.

    ``received`` names, for some of the columns, another column with the content that came with a
    copy of the row. ``folded_root`` is the root that this content would give, and ``verified`` tells
    whether it is the same. Without it, the rows are checked as they are.

    Repeated rows are leaves of their own. A lone leaf is its group's digest, and a lone group's
    digest the root. An empty table gives no rows; other columns are ignored. Each task holds
    16 ** ``levels`` leaves at a time.
    """
    current = [F.col(quoted((received or {}).get(c, c))) for c in columns]
    leaves = rows.select(
        F.col(quoted(key)).alias("key"),
        F.col(quoted(group)).cast("string").alias("tree"),
        row_digest([F.col(quoted(c)) for c in columns]).alias("digest"),
        row_digest(current).alias("received"),
    )
    leaves = written(numbered(written(leaves, "leaves"), "tree", ["key", "digest"]), "manifest-leaves")
    tiers = _tiers(leaves, levels)
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.lit(None).cast("string").alias("received"))
    groups = written(numbered(written(groups, "group-digests"), "tree", ["key"]), "manifest-groups")
    over_groups = _tiers(groups, levels)
    root = over_groups[-1].select("tree", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    subroots = written(_located(over_groups, root, levels), "group-paths")
    found = _located(tiers, subroots.select(F.col("key").alias("tree"), F.col("digest").alias("top"), "path"), levels)
    whole = root.first()
    return found.select(
        "key",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(whole and whole.top).cast("string").alias("root"),
        "path",
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(whole and whole.top)).alias("verified"),
    )
