"""Looking back in time within each key, however many rows one key has.

A window over a key puts all its rows into one task. Here the table is cut into ranges of key and time
first, so that a busy key spans several, and only the last value of each range is carried on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.sources.parquet import staged


def with_previous(rows: DataFrame, key: str, order: Sequence[str], value: Column, out: str = "previous") -> DataFrame:
    """``rows`` with the last non-null ``value`` among the earlier rows of the same key, null if there is none.

    Rows that are equal in ``order`` should have equal values, or null.
    """
    ranges = rows.withColumn("_value", value).repartitionByRange(col(key), *[col(c) for c in order])
    ranges = staged(ranges.withColumn("_range", F.spark_partition_id()), "timeline")
    known = F.when(F.col("_value").isNotNull(), F.struct(*[col(c) for c in order], F.col("_value").alias("_last")))
    ends = ranges.groupBy(col(key).alias("_of"), F.col("_range").alias("_later")).agg(F.max(known)["_last"].alias("_last"))
    before = Window.partitionBy("_of").orderBy("_later").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_of", "_later", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    # only a key that spans ranges has one, so there are fewer than ranges
    carried = F.broadcast(carried.where(F.col("_carried").isNotNull()))

    earlier = Window.partitionBy("_range", col(key)).orderBy(*[col(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    found = ranges.withColumn("_own", F.last("_value", ignorenulls=True).over(earlier))
    found = found.join(carried, (F.col("_range") == F.col("_later")) & col(key).eqNullSafe(F.col("_of")), "left")
    return found.select(*[col(c) for c in rows.columns], F.coalesce("_own", "_carried").alias(out))


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str) -> DataFrame:
    """Every row of ``left`` with the other columns of the latest row of ``right`` that has its key and isn't later.

    ``right`` has at most one row for each key and time, and besides the key no column name that
    ``left`` has. Left rows without an earlier one stay, with nulls.
    """
    values = [c for c in right.columns if c != key]
    known = right.select(col(key).alias("_key"), col(right_time).alias("_time"), F.lit(0).alias("_side"), F.struct(*[col(c) for c in values]).alias("_known"))
    asked = left.select(col(key).alias("_key"), col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*[col(c) for c in left.columns]).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True)
    found = with_previous(both, "_key", ["_time", "_side"], F.col("_known")).where("_side = 1")
    return found.select("_row.*", *[F.col("previous")[c].alias(c) for c in values])
