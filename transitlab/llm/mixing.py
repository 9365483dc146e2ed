"""Mixing of sources to target weights by proportionate-fair scheduling.

Every source's documents are cut into blocks of about equal size, and the mixture is a sequence
of slots that each take one block. Block k of a source with n of N slots is released at slot
k * N / n and due by slot (k + 1) * N / n; every slot takes, of the released blocks, the one that
is due first. All deadlines are met, so at any point each source has had its share of the slots to
within one block.

A source that is used up before the others starts over, so the mixture holds every document at
least once and keeps to the weights up to its end. A handful of documents can't fill a large share
of a corpus without being repeated beyond reason; such a source gets the share that it can fill,
and the others divide the rest by their weights. Every row states both shares.

Amounts follow from the exact weights: where they ask for less than a whole block, the block is
smaller. The schedule has a bounded number of slots, as blocks grow with a very large corpus.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm.tables import quoted, written

#: Columns that the operator adds, with their types; input columns of these names are replaced.
PLACE = {
    "epoch": "int",
    "block": "bigint",
    "release": "bigint",
    "deadline": "bigint",
    "slot": "bigint",
    "target_share": "double",
    "share": "double",
}


def fair_slots(blocks: Sequence[int]) -> np.ndarray:
    """The slot of every block, earliest deadline first; ``blocks`` has each source's number of them.

    The blocks of the first source come first in the result, in order, then those of the second.
    """
    total = sum(blocks)
    first = [0, *accumulate(blocks)]
    slots = np.zeros(total, np.int64)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]  # each source's next block, by its release
    ready: list[tuple[int, int, int]] = []  # released ones, by deadline
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // blocks[i]), i, k))
        _, i, k = heapq.heappop(ready)
        slots[first[i] + k] = slot
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) * total // blocks[i], i, k + 1))
    return slots


def source_sizes(docs: DataFrame, source: str, text: str, most: int) -> dict[str | None, int]:
    """Bytes of text and 16 for each document, by source; an error if there are over ``most`` sources."""
    size = F.coalesce(F.octet_length(F.col(quoted(text)).cast("string")), F.lit(0)) + 16
    sizes = docs.groupBy(F.col(quoted(source)).cast("string").alias("source")).agg(F.sum(size.cast("bigint")).alias("bytes"))
    rows = sizes.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"there are over {most} sources; group them")
    return {r.source: r.bytes for r in sorted(rows, key=lambda r: (r.source is None, r.source or ""))}


def tempered_weights(sizes: Mapping[str | None, int], exponent: float) -> dict[str | None, float]:
    """Weights in proportion to the sizes to a power: below 1, small sources gain on large ones."""
    return {source: size**exponent for source, size in sizes.items()}


def uses_of_sources(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most_epochs: int) -> dict[str | None, float]:
    """How many times each source is used, at least 1 and at most ``most_epochs``.

    The source that is largest for its weight is used once, and the others as their weights say.
    """
    longest = max(size / weights[s] for s, size in sizes.items())
    return {s: min(max(1.0, longest * weights[s] / size), float(most_epochs)) for s, size in sizes.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.8,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_bytes: int = 2**16,
    most_slots: int = 2**18,
    most_sources: int = 100_000,
    seed: int = 0,
    most_epochs: int = 16,
) -> DataFrame:
    """``docs`` in mixed order, with the target share of every source at any point.

    Without ``weights``, they are the sources' sizes to the power ``exponent``. Sources without a
    given weight are an error, as are more than ``most_sources``; a null source is one of its own.
    Blocks have about ``block_bytes``, or more where the mixture would have over ``most_slots`` of
    them, not counting one for each source. A seeded hash assigns documents to blocks. No document
    is used more than ``most_epochs`` times.

    Adds ``epoch`` (0 for a document's first use), ``block``, ``release``, ``deadline``, ``slot``,
    ``target_share`` (the source's weight, of all) and ``share`` (what it has of the mixture's
    bytes; another figure than the target only where a source would be used too often), and
    replaces input columns of these names. The rows are sorted by slot. Repeated rows stay
    repeated; null and empty texts count 16 bytes; an empty table gives an empty one.
    """
    sizes = source_sizes(docs, source_col, text_col, most_sources)
    kept = docs.select(*[F.col(quoted(c)) for c in docs.columns if c.lower() not in PLACE])
    if not sizes:
        return kept.withColumns({c: F.lit(None).cast(t) for c, t in PLACE.items()})
    weights = tempered_weights(sizes, exponent) if weights is None else weights
    if missing := [s for s in sizes if s not in weights]:
        raise ValueError(f"no weight is given for the sources {missing}")
    if low := [s for s in sizes if not 0 < weights[s] < math.inf]:
        raise ValueError(f"the weights of the sources {low} aren't above 0")
    uses = uses_of_sources(sizes, weights, most_epochs)
    amounts = [size * uses[s] for s, size in sizes.items()]
    block = max(block_bytes, sum(amounts) / most_slots)
    blocks = [math.ceil(amount / block) for amount in amounts]
    slots, total = fair_slots(blocks), sum(blocks)

    spark, weight = docs.sparkSession, sum(weights[s] for s in sizes)
    sources = pa.table(
        {
            "_of": pa.array(sizes, pa.string()),
            "_uses": pa.array(uses.values(), pa.float64()),
            "_blocks": pa.array(blocks, pa.int64()),
            "_first": pa.array([0, *accumulate(blocks)][:-1], pa.int64()),
            "target_share": pa.array([weights[s] / weight for s in sizes], pa.float64()),
            "share": pa.array([amount / sum(amounts) for amount in amounts], pa.float64()),
        }
    )
    # both tables are bounded: a row for each source, and one for each slot
    sources = F.broadcast(written(spark.createDataFrame(sources), "mixed-sources"))
    schedule = F.broadcast(written(spark.createDataFrame(pa.table({"_block": np.arange(total), "slot": slots})), "mixing-schedule"))

    order = F.xxhash64(F.col(quoted(id_col)), F.col(quoted(text_col)), F.lit(seed))
    placed = kept.join(sources, F.col(quoted(source_col)).cast("string").eqNullSafe(F.col("_of")))
    # a document's place in one use of its source, from 0 to 1
    placed = placed.withColumn("_order", order).withColumn("_at", F.shiftrightunsigned("_order", 11) / F.lit(2.0**53))
    placed = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_uses") - F.col("_at")) - 1).cast("int"))))
    own = F.floor((F.col("epoch") + F.col("_at")) / F.col("_uses") * F.col("_blocks"))
    placed = placed.withColumn("block", F.least(own, F.col("_blocks") - 1))
    placed = placed.withColumns(
        {
            "release": F.expr(f"block * {total} div _blocks"),
            "deadline": F.expr(f"((block + 1) * {total} + _blocks - 1) div _blocks"),
            "_block": F.col("_first") + F.col("block"),
        }
    )
    placed = placed.join(schedule, "_block").repartitionByRange("slot", "_order").sortWithinPartitions("slot", "_order")
    return placed.select(*[F.col(quoted(c)) for c in kept.columns], *PLACE)
