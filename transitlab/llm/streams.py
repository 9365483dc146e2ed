"""Sorted rows read group by group inside a task, without holding more than one group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_groups(
    rows: DataFrame, keys: list[str], order: list[str], read: Callable[[Iterator[tuple]], Iterable[tuple]], schema: T.StructType, batch_rows: int = 1024
) -> DataFrame:
    """The tuples that ``read`` yields for the rows of every group, which come as tuples sorted by ``order``.

    ``keys`` name the group and are the first columns of ``rows``. Groups are dealt out to tasks by
    their keys, and many small ones cost no more than a few large ones. ``read`` gets an iterator, so
    it alone decides how much of a group is in memory.
    """
    returned = to_arrow_schema(schema)
    width = len(keys)

    def batch(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), returned)], schema=returned)

    def over(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        out: list[tuple] = []
        for _, own in groupby(tuples, key=lambda row: row[:width]):
            for made in read(own):
                out.append(made)
                if len(out) == batch_rows:
                    yield batch(out)
                    out = []
        if out:
            yield batch(out)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(over, schema)
