"""Positions of rows in large sorted groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlab.llm.tables import written


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, each row's position in its group from 0 on, and ``size``, the group's row count.

    The table is sorted over all tasks, so a group may hold any share of the rows. Only the counts of
    each group in each partition are summed up. Rows that are equal in ``order`` keep their order in
    the input, which must be the same whenever it is read, as that of a written table is. Nulls come first.
    """
    keys = [group, *order, "_row"]
    dealt = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # the id has the partition above 33 bits and the row in it below
    ranked = written(dealt.drop("_row").withColumn("_id", F.monotonically_increasing_id()), "sorted-rows")
    partition = F.shiftright("_id", 33)
    runs = ranked.groupBy(F.col(group).alias("_group"), partition.alias("_partition")).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy("_group")
    before = own.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    runs = written(runs.select("_group", "_partition", shift.alias("_shift"), F.sum("_n").over(own).alias("size")), "group-runs")
    same = (partition == F.col("_partition")) & F.col(group).eqNullSafe(F.col("_group"))
    return ranked.join(runs, same).select(*rows.columns, (F.col("_id") + F.col("_shift")).alias("place"), "size")
