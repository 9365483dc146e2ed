"""Random shards by an external shuffle in two passes.

The first pass scatters rows into buckets by seeded hashes: a consistent hash of the key names
the shard, and a second hash the bucket within it, so that a bucket fits in memory however
large a shard is. The second pass shuffles every bucket in memory (Fisher-Yates) and writes it.
The concatenation of a shard's buckets is then a uniformly random order of its rows.

Key and shard count alone decide a row's shard. With one more shard, rows move only into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.llm.tables import quoted, written

#: Columns that the writer adds; input columns of these names are replaced.
PLACE = ("shard", "bucket", "place")


def consistent_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each uint64 hash: a jump consistent hash, near-uniform over ``shards``."""
    state = hashes.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    following = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key, shards: int, seed: int = 0):
    """A column with the shard of ``key`` (a column) among ``shards``."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(consistent_shard(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return shard(F.xxhash64(key, F.lit(seed)))


def _shuffled(seed: int):
    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [("_order", "ascending"), ("_tie", "ascending")]))
        order = np.random.default_rng([seed, key[0].as_py(), key[1].as_py()]).permutation(len(rows))  # Fisher-Yates
        rows = rows.take(pa.array(order)).drop_columns(["_order", "_tie"])
        return rows.append_column("place", pa.array(np.arange(len(rows)), pa.int64()))

    return shuffle


def write_shards(
    docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_mb: int = 64
) -> DataFrame:
    """Shuffle ``docs`` into ``shards`` folders of Parquet files under ``path``, which must not exist.

    Every row is written once with all its columns, plus its ``shard``, the ``bucket`` within it
    and its ``place`` within the bucket; input columns of these names are replaced. Buckets hold
    about ``bucket_mb`` of text. Rows with one key, null included, share a shard, which then has more
    buckets; their texts spread them over these, and rows that are copied very often are dealt out
    one by one. Repeated rows are kept. A lost task gives the same order again, provided that
    reading ``docs`` again does. Returns the written rows as ``read_shards`` does.
    """
    size = F.coalesce(F.octet_length(F.col(quoted(text)).cast("string")), F.lit(0)) + 16
    shard = shard_of(F.col(quoted(key)), shards, seed)
    tie = F.xxhash64(F.col(quoted(key)), F.col(quoted(text)), F.lit(seed + 1))
    sizes = docs.select(shard.alias("shard"), size.cast("bigint").alias("size")).groupBy("shard").agg(F.sum("size").alias("size"))
    buckets = [1] * shards
    for row in sizes.collect():  # one for each shard
        buckets[row.shard] = max(1, -(-row["size"] // (bucket_mb * 2**20)))
    bucket = F.pmod("_tie", F.col("_buckets"))
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() not in PLACE]
    placed = docs.select(*kept, shard.alias("shard"), F.xxhash64(F.col(quoted(key))).alias("_order"), tie.alias("_tie"))
    placed = placed.withColumn("_buckets", F.element_at(F.lit(buckets), F.col("shard") + 1))
    if max(buckets) > 1:
        # copies that would fill a good part of a bucket; there are few, as each stands for that much text
        crowds = docs.groupBy(tie.alias("_crowd")).agg(F.sum(size.cast("bigint")).alias("_size"), F.count("*").alias("_n"))
        crowds = written(crowds.where((F.col("_size") > bucket_mb * 2**18) & (F.col("_n") > 1)).select("_crowd"), "copied-rows")
        placed = placed.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(crowds), F.col("_tie") == F.col("_crowd"), "left")
        bucket = F.when(F.col("_crowd").isNotNull(), F.pmod("_row", F.col("_buckets"))).otherwise(bucket)
    placed = placed.withColumn("bucket", bucket.cast("int")).drop("_buckets", "_row", "_crowd")
    schema = placed.drop("_order", "_tie").withColumn("place", F.lit(0).cast("bigint")).schema
    shuffled = placed.groupBy("shard", "bucket").applyInArrow(_shuffled(seed), schema)
    shuffled.sortWithinPartitions("shard", "bucket", "place").write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, schema)


def read_shards(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows that ``write_shards`` wrote, with ``slot``, the position in the shard from 0 on."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    offsets = written(offsets, "bucket-offsets")  # so that Spark knows that it is small, and leaves the texts where they are
    placed = rows.join(offsets, ["shard", "bucket"])
    return placed.withColumn("slot", F.col("_first") + F.col("place")).drop("_first", "bucket", "place")
