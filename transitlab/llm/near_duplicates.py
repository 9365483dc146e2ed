"""Near-duplicate documents by SimHash fingerprints that are compared bit by bit.

A fingerprint summarises a text's word shingles in 64 bits; texts whose fingerprints differ
in few bits are linked, and linked texts form groups. Finding the links takes three steps:

1. Equal fingerprints are merged, so that copies cost one comparison.
2. Fingerprints within the radius agree in all but ``radius`` pieces of their bits. Each is
   put into one block for every choice of the other pieces; two that link share a block.
3. A block stores its fingerprints as bit planes: one machine word holds one bit of 64 of
   them. Carry-save counters add the differences to one fingerprint for 64 others at once, and
   a word is abandoned as soon as all of its 64 distances exceed the radius.

A block returns a spanning star for each of its groups, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm.components import connected_components
from transitlab.llm.tables import quoted, written

SEED = 42
#: Fingerprints in a block, about, and at most on either side of one comparison.
BLOCK_ROWS, TILE_ROWS = 4096, 8192

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 if it has no word.

    Words are separated by ASCII white space, A-Z is lower-cased. A bit is set if over half of
    the shingles' XXH64 values have it; a text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for done in range(0, count, 8192):
        part = np.fromiter(hashes, np.uint64, min(8192, count - done))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every document, the fingerprint as a signed bigint."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            values = np.fromiter((simhash(t, shingle_words) for t in part), np.uint64, len(part))
            yield pd.Series(values.view(np.int64))

    return docs.select(
        F.col(quoted(id_col)).alias("id"), fingerprint(F.col(quoted(text_col)).cast("string")).alias("fingerprint")
    )


def within_radius(values: np.ndarray, radius: int, equal_bits: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the uint64 ``values`` differ in at most ``radius`` bits, as bit words.

    Returns (row, word, bits): bit j of ``bits`` says that value ``row`` and value
    ``64 * word + j`` are within the radius. ``equal_bits`` masks bits known to be equal.
    """
    n = len(values)
    words = -(-n // 64)
    order = [np.uint64(b) for b in range(64) if not equal_bits >> b & 1]
    lanes = np.zeros(words * 64, np.uint64)
    lanes[:n] = values
    planes = [np.packbits((lanes >> b & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64) for b in order]
    unused = np.packbits(np.arange(words * 64) >= n, bitorder="little").view(np.uint64)
    depth = (radius + 1).bit_length() if radius & (radius + 1) else radius.bit_length()
    ahead = 2**depth - 1 - radius  # the counters start here, so that they overflow beyond the radius
    found = []
    for first in range(0, n, 256):
        own = values[first : first + 256]
        row, word = (x.ravel() for x in np.indices((len(own), words)))
        over = unused[word]
        counters = [np.full(len(row), _ALL if ahead >> k & 1 else 0, np.uint64) for k in range(depth)]
        for i, (bit, plane) in enumerate(zip(order, planes)):
            flip = np.where(own >> bit & np.uint64(1), _ALL, np.uint64(0))
            carry = plane[word] ^ flip[row]
            for k in range(depth):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if i % 4 == 3 and i >= 11:  # abandon the words in which every distance exceeds the radius
                left = np.flatnonzero(over != _ALL)
                if len(left) < 0.8 * len(over):
                    row, word, over = row[left], word[left], over[left]
                    counters = [c[left] for c in counters]
        left = np.flatnonzero(over != _ALL)
        found.append((row[left] + first, word[left], ~over[left]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64))


def block_roots(values: np.ndarray, radius: int, equal_bits: int = 0) -> np.ndarray:
    """For each value the index of the first value of its group, over links within the radius."""
    row, word, bits = within_radius(values, radius, equal_bits)
    begin = np.searchsorted(row, np.arange(len(values) + 1))
    roots = np.arange(len(values))
    linked = np.bincount(row, np.bitwise_count(bits), len(values)) > 1
    unseen = np.full(-(-len(values) // 64), _ALL)
    for first in np.flatnonzero(linked):
        if not int(unseen[first // 64]) >> int(first % 64) & 1:
            continue
        waiting = [first]
        while waiting:
            at = waiting.pop()
            cells = slice(begin[at], begin[at + 1])
            new = bits[cells] & unseen[word[cells]]
            unseen[word[cells]] &= ~new
            hit = np.flatnonzero(new)
            cell, bit = np.nonzero(np.unpackbits(new[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            members = word[cells][hit][cell] * 64 + bit
            roots[members] = first
            waiting.extend(members[members != at].tolist())
    return roots


def block_masks(radius: int, bits: int) -> list[int]:
    """Masks of at least ``bits`` bits each; values within the radius agree under one of them."""
    for pieces in range(radius + 1, 65):
        edges = [64 * i // pieces for i in range(pieces + 1)]
        masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(pieces)]
        chosen = [sum(c) for c in combinations(masks, pieces - radius)]
        if min(m.bit_count() for m in chosen) >= bits:
            return [_lowest(m, bits) for m in chosen]
    raise ValueError(f"no blocks of {bits} equal bits within radius {radius}")


def _lowest(mask: int, bits: int) -> int:
    kept = 0
    for _ in range(bits):
        kept |= mask & -mask
        mask &= mask - 1
    return kept


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges ``(u, v)`` that connect the distinct ``fingerprint`` values as all links within the radius do.

    A block with many values is compared in tiles of bounded size, each a task's work of its own.
    """
    count = distinct.count()
    masks = block_masks(radius, max(0, math.ceil(math.log2(max(1, count) / BLOCK_ROWS))))
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("bigint")).alias("key"))
            for i, m in enumerate(masks)
        ]
    )
    rows = distinct.select("fingerprint", F.inline(keys))
    large = rows.groupBy("block", "key").count().where(F.col("count") > TILE_ROWS)
    large = written(large.select("block", "key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")), "large-blocks")
    parted = rows.join(large, ["block", "key"], "left").fillna(1, ["parts"])
    parted = parted.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = parted.select("fingerprint", "block", "key", "part", other).select(
        "fingerprint", "block", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )

    def star(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy(np.int64))
        roots = block_roots(values.view(np.uint64), radius, masks[key[0]])
        linked = np.flatnonzero(roots != np.arange(len(values)))
        return pd.DataFrame({"u": values[linked], "v": values[roots[linked]]})

    return tiles.groupBy("block", "key", "low", "high").applyInPandas(star, "u bigint, v bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """The group of every document: ``(id, fingerprint, component)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; component is the
    smallest id that is reachable over links, the document's own included. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Rows without an id get a row each but
    name no component; repeated rows stay repeated. Other columns of ``docs`` are ignored.
    """
    marked = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(links(distinct, radius))
    rooted = members.select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(rooted, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    groups = written(rooted.join(smallest, "root").select("fingerprint", "component"), "fingerprint-groups")
    return marked.join(groups, "fingerprint", "left").select("id", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that share an id count as one document; rows without an id all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    dropped = groups.where("id <> component").select(F.col("id").alias("_dropped_id"))
    return docs.join(written(dropped, "dropped-documents"), F.col(quoted(id_col)) == F.col("_dropped_id"), "left_anti")
