"""Search for benchmark items in a corpus.

A window as long as an item slides over a document. The window's SimHash, of word shingles, is
compared with the items' through a multi-index: the 64 bits are cut into one more block than the
radius, so every fingerprint within the radius agrees with the item's in a whole block. Candidates
are then compared exactly, by the shingles' shared weight.

Similar texts share shingles, so only windows with a shingle of some item of their length are made.

Items of fewer words than a shingle are searched for as they are, by a hash of all their words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from transitlab.llm.tables import quoted, written

WORD = re.compile(r"[^\W_]+")
#: Scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{UNSPACED}]")
_MIXED_WORD = re.compile(rf"(?=[^\W_])[{UNSPACED}]|[^\W_{UNSPACED}]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """A uint64 hash of every word: lower-cased letters and digits, or one character of an unspaced script."""
    text = (text or "").lower()
    words = (_MIXED_WORD if not text.isascii() and _UNSPACED.search(text) else WORD).findall(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A uint64 hash of every ``size`` consecutive words, of the words' hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _ones(hashes: np.ndarray) -> np.ndarray:
    """Running counts of each bit, from 0 before the first hash."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(0, dtype=np.int32)])


def shared_weights(hashes: np.ndarray, span: int, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each window of ``span`` shingles, how many it shares with an item, at most as often as the item has them.

    ``known`` has the item's distinct shingles in order, and ``counts`` how often it has each. A
    shingle at place p counts in the windows that hold it, but not the ``counts``-th place before
    p that has the same shingle. Places enter and leave as the window moves; none is counted anew.
    """
    which = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    places = np.flatnonzero(known[which] == hashes)
    places = places[np.argsort(which[places], kind="stable")]  # equal shingles side by side, in order
    value = which[places]
    earlier = np.arange(len(places)) - counts[value]
    full = (earlier >= 0) & (value[np.maximum(earlier, 0)] == value)
    first = np.maximum(places - span + 1, np.where(full, places[np.maximum(earlier, 0)] + 1, 0))
    size = len(hashes) + 1
    return np.cumsum(np.bincount(first, minlength=size) - np.bincount(places + 1, minlength=size))[: len(hashes) - span + 1]


class BenchmarkIndex:
    """Items by length in shingles, with a table from each block's value to the items that have it."""

    def __init__(self, items: list[tuple], size: int, radius: int, least: float):
        self.size, self.least, self.radius = size, least, radius
        self.ids, self.weights, prints = [], [], []
        known = []
        self.by_length: dict[int, list[int]] = defaultdict(list)
        short: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = word_hashes(text)
            hashes = shingles(words, size)
            if 0 < len(words) < size:
                short[len(words)][int(shingles(words, len(words))[0])].append(item)
            if len(hashes):
                self.by_length[len(hashes)].append(len(self.ids))
                self.ids.append(item)
                self.weights.append(np.unique(hashes, return_counts=True))
                prints.append(self.simhash(_ones(hashes), np.zeros(1, int), len(hashes))[0])
                own = np.unique(hashes)
                known.append(np.stack([own, np.full(len(own), len(hashes), np.uint64)]))
        # by number of words: the hashes of shorter items in order, and the items of each
        self.short = {n: (np.array(sorted(own), np.uint64), dict(own)) for n, own in short.items()}
        # every shingle with the lengths of the items that have it
        self.known, self.lengths = np.unique(np.concatenate(known, axis=1), axis=1) if known else np.zeros((2, 0), np.uint64)
        self.marks = np.zeros(2**20, bool)  # a first look, for speed
        self.marks[self.known >> np.uint64(44)] = True
        self.prints = np.array(prints, np.uint64)
        edges = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]

    @staticmethod
    def simhash(ones: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        set_bits = 2 * (ones[starts + length] - ones[starts]) > length
        return np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()

    def candidates(self, prints: np.ndarray, items: np.ndarray) -> np.ndarray:
        """True for each pair (window, item) within the radius, found block by block."""
        near = np.zeros((len(prints), len(items)), bool)
        for shift, mask in self.blocks:
            keys = prints >> shift & mask
            own = self.prints[items] >> shift & mask
            order = np.argsort(own, kind="stable")
            low, high = np.searchsorted(own[order], keys), np.searchsorted(own[order], keys, "right")
            window = np.repeat(np.arange(len(prints)), high - low)
            place = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            item = order[place]
            close = np.bitwise_count(prints[window] ^ self.prints[items[item]]) <= self.radius
            near[window[close], item[close]] = True
        return near

    def find(self, text: str | None) -> Iterator[tuple]:
        """(item, first word, words, distance, similarity) of the best window of each item that is found."""
        words = word_hashes(text)
        for length, (known, items) in self.short.items():
            own = shingles(words, length)
            places = np.flatnonzero(known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own)
            for value, first in zip(*np.unique(own[places], return_index=True)):
                for item in items[int(value)]:
                    yield item, int(places[first]), length, 0, 1.0
        hashes = shingles(words, self.size)
        shared = np.flatnonzero(self.marks[hashes >> np.uint64(44)])
        first, last = (np.searchsorted(self.known, hashes[shared], side) for side in ("left", "right"))
        lengths = {int(n) for a, b in zip(first, last) for n in self.lengths[a:b]}
        shared = shared[last > first]
        for length in sorted(lengths):
            items = np.array(self.by_length[length])
            span = min(length, len(hashes))
            if span < self.least * length:
                continue
            # windows that hold a shared shingle, a stretch of nearby ones at a time
            breaks = np.flatnonzero(np.diff(shared) >= span) + 1
            step = max(256, min(4096, 2**22 // len(items)))
            best: dict[int, tuple] = {}
            for part in np.split(shared, breaks):
                first, last = max(0, part[0] - span + 1), min(part[-1], len(hashes) - span)
                for at in range(first, last + 1, step):
                    starts = np.arange(at, min(at + step, last + 1))
                    near = hashes[at : starts[-1] + span]
                    prints = self.simhash(_ones(near), starts - at, span)
                    found = self.candidates(prints, items)
                    for i in np.flatnonzero(found.any(axis=0)):
                        item, windows = int(items[i]), np.flatnonzero(found[:, i])
                        common = shared_weights(near, span, *self.weights[item])[windows]
                        weight = common.max() / (span + length - common.max())
                        if weight >= self.least and weight > best.get(item, (0,))[0]:
                            window = windows[np.argmax(common)]
                            distance = int(prints[window] ^ self.prints[item]).bit_count()
                            best[item] = (float(weight), at + window, span, distance)
            for item, (weight, start, span, distance) in best.items():
                yield self.ids[item], int(start), int(span) + self.size - 1, distance, weight


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    radius: int = 16,
    least_similarity: float = 0.8,
    items_at_once: int = 20_000,
) -> DataFrame:
    """Where documents hold benchmark items: one row for each document row and item found in it.

    Returns ``id``, ``item``, ``start`` and ``words`` (the most similar window, in words from 0),
    ``distance`` (bits in which the fingerprints differ) and ``similarity``, at least
    ``least_similarity``. Whole texts are searched. Benchmarks of any size are searched for in
    blocks of ``items_at_once`` items. Items of fewer words than a shingle are found where all their
    words stand, so an item of one word is found in every text that has it. Where a script has no
    spaces, each character is a word. Null and empty texts match nothing; repeated rows and items are each reported; other columns are ignored.
    """
    spark = docs.sparkSession
    ids, texts = F.col(quoted(id_col)), F.col(quoted(text_col)).cast("string")
    searched = docs.select(ids.alias("id"), texts.alias("text"))
    items = benchmark.select(F.col(quoted(item_col)).alias("item"), F.col(quoted(item_text_col)).cast("string").alias("text"))
    schema = T.StructType([searched.schema["id"], items.schema["item"]])
    schema = schema.add("start", "long").add("words", "long").add("distance", "integer").add("similarity", "double")
    returned = to_arrow_schema(schema)
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = BenchmarkIndex([tuple(r) for r in own.collect()], shingle_words, radius, least_similarity)
        sent = spark.sparkContext.broadcast(index)

        def search(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part in parts:
                rows = [
                    (i, *hit)
                    for i, text in zip(part["id"].to_pylist(), part["text"].to_pylist())
                    for hit in sent.value.find(text)
                ]
                columns = zip(*rows) if rows else [[]] * len(returned)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, returned)], schema=returned)

        hits = searched.mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents in which ``find_benchmark_passages`` finds an item.

    Rows without an id can't be told apart and all stay.
    """
    hits = find_benchmark_passages(docs, benchmark, id_col, **options).select(F.col("id").alias("_found_id")).distinct()
    return docs.join(written(hits, "contaminated-documents"), F.col(quoted(id_col)) == F.col("_found_id"), "left_anti")
