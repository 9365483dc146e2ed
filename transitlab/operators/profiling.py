"""Counts, distinct counts, summary statistics and column profiles.

Per-column statistics over many columns are computed in one scan: each row is
unpivoted into one ``(position, value-as-text)`` pair per column, pairs are
de-duplicated with a map-side partial aggregation, and only the distinct pairs
are shuffled. A value that fills a third of the table costs no more than any
other, since each task combines its copies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.functions.columns import (
    canonical_text,
    col,
    field_types,
    is_fractional,
    is_numeric,
    short_type,
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every repeat counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Rows per distinct combination of ``columns``; null forms its own group."""
    return df.groupBy(*[col(c).alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("count"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """``value_counts`` of one column plus each group's share of all rows.

    The total comes from a window over the grouped counts, so the input is
    evaluated once; meant for columns with few distinct values (labels,
    categories), since the grouped counts meet in one task for the total.
    """
    counts = value_counts(df, column)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(col(column), "count", (F.col("count") / total).alias("share"))


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n_distinct``, null counting as a value, NaN as one, -0.0 as 0.0."""
    return df.select(col(column).alias("v")).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))


def _column_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A small table of ``(position, column)`` for a schema's columns."""
    return spark.createDataFrame(list(enumerate(names)), "position int, column string")


def _distinct_value_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per column position: distinct values (null counting), null cells and rows."""
    types = field_types(df)
    pairs = F.array(
        *[F.struct(F.lit(i).alias("p"), canonical_text(c, types[c]).alias("v")) for i, c in enumerate(names)]
    )
    cells = df.select(F.inline(pairs))
    per_value = cells.groupBy("p", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_null"),
        F.sum("n").alias("n_rows"),
    )


def column_cardinality(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per column: ``column``, ``n_distinct`` (null, NaN and -0.0 rules as above) and ``is_constant``."""
    names = list(df.columns if columns is None else columns)
    stats = _distinct_value_stats(df, names)
    return (
        _column_names(_spark(df), names)
        .join(stats, F.col("position") == F.col("p"), "left")
        .select(
            "position",
            "column",
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            (F.coalesce(F.col("n_distinct"), F.lit(0)) == 1).alias("is_constant"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, rows, nulls (NaN is not null), distinct values, constant flag."""
    names = df.columns
    types = field_types(df)
    spark = _spark(df)
    described = spark.createDataFrame(
        [(i, c, short_type(types[c])) for i, c in enumerate(names)],
        "position int, column string, data_type string",
    )
    stats = _distinct_value_stats(df, names)
    n_rows = df.agg(F.count(F.lit(1)).alias("table_rows"))
    return (
        described.join(stats, F.col("position") == F.col("p"), "left")
        .crossJoin(F.broadcast(n_rows))
        .select(
            "position",
            "column",
            "data_type",
            F.col("table_rows").alias("n_rows"),
            F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            (F.coalesce(F.col("n_distinct"), F.lit(0)) == 1).alias("is_constant"),
        )
    )


def approx_cardinality(df: DataFrame, columns: Iterable[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """Per column: an estimate of its distinct non-null values, from HyperLogLog sketches.

    Each column feeds a DataSketches HLL sketch with 2^``lg_config_k`` buckets
    (a relative error near 0.8% at the default, exact for small counts); the
    sketches are compact binary buffers merged across tasks, so one pass serves
    any number of columns. Values are compared as canonical text: text exactly,
    NaN as one value, -0.0 as 0.0; sketches pass over empty text, so each value
    gets a prefix. A column with no non-null value gives 0.
    """
    names = list(df.columns if columns is None else columns)
    types = field_types(df)
    aggs = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), canonical_text(c, types[c])), lg_config_k)).alias(f"a{i}")
        for i, c in enumerate(names)
    ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(names)
        ]
    )
    return one.select(F.inline(rows))


def _as_number(name: str, data_type: T.DataType):
    if is_numeric(data_type):
        return col(name).cast("double")
    if isinstance(data_type, T.StringType):
        return col(name).try_cast("double")
    return F.lit(None).cast("double")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summary per chosen column: non-null count, mean, sample deviation, minimum, maximum.

    Mean and deviation are over the values that read as numbers (null if none;
    deviation null below two). Minimum and maximum follow the column's own order
    (text by code point, NaN above every number) and are returned as text.
    """
    types = field_types(df)
    aggs = []
    for i, c in enumerate(columns):
        x = _as_number(c, types[c])
        aggs += [
            F.count(col(c)).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(col(c)).cast("string").alias(f"lo{i}"),
            F.max(col(c)).cast("string").alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows))


def describe_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """``describe_columns`` for every numeric column not in ``exclude``, with numeric min and max."""
    skip = set(exclude)
    types = field_types(df)
    names = [c for c in df.columns if c not in skip and is_numeric(types[c])]
    aggs = []
    for i, c in enumerate(names):
        x = col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(names)
        ]
    )
    return one.select(F.inline(rows))


def missing_value_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: type, null count, NaN count (0 for non-float types), and whether it is a usable feature.

    A column is usable when it is numeric and holds neither null nor NaN.
    """
    types = field_types(df)
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(F.when(col(c).isNull(), 1)).alias(f"z{i}"))
        if is_fractional(types[c]):
            aggs.append(F.count(F.when(F.isnan(col(c)), 1)).alias(f"q{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"q{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(short_type(types[c])).alias("data_type"),
                F.col(f"z{i}").cast("bigint").alias("n_null"),
                F.col(f"q{i}").cast("bigint").alias("n_nan"),
                (F.lit(is_numeric(types[c])) & (F.col(f"z{i}") == 0) & (F.col(f"q{i}") == 0)).alias("usable"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows))


def _digest(df: DataFrame):
    """A SHA-256 of the whole row: null differs from empty text, all NaN are equal."""
    types = field_types(df)
    values = [F.coalesce(F.concat(F.lit("="), canonical_text(c, types[c])), F.lit("")) for c in df.columns]
    # each value comes with its length, so that no two rows read the same
    return F.sha2(F.concat(*[F.concat(F.length(v).cast("string"), F.lit(":"), v) for v in values]).cast("binary"), 256)


def key_duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: ``n_rows``, ``n_versions`` (distinct whole rows) and ``conflicting``.

    Whole rows are compared with nulls equal to nulls and NaN to NaN, by a digest,
    so the table is read once and only keys and digests are shuffled. Both
    groupings are partial aggregations, so a key on a third of the table is
    combined inside each task before any shuffle.
    """
    versions = df.select(col(key).alias(key), _digest(df).alias("_digest")).groupBy(col(key), "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    counted = versions.groupBy(col(key)).agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return counted.filter(F.col("n_rows") >= 2).select(col(key), "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, quantiles: dict[str, float], bin_width: int) -> DataFrame:
    """Values that occur at the given shares of each group, as columns named by ``quantiles``.

    ``value`` is an integer; nulls are left out, and a group of nulls gives none. Rows are counted per bin of
    ``bin_width``, and only the bins that hold a wanted value are counted by single values. No task
    gathers a group's values, only its bins and the values of one bin.
    """
    groups = [col(c) for c in group_cols]
    binned = df.where(col(value).isNotNull()).select(*groups, col(value).alias("_value"), F.floor(col(value) / bin_width).alias("_bin"))
    own = Window.partitionBy(*groups)
    up_to = own.orderBy("_bin")
    bins = binned.groupBy(*groups, "_bin").agg(F.count("*").alias("_n"))
    bins = bins.select(*groups, "_bin", "_n", F.sum("_n").over(up_to).alias("_upto"), F.sum("_n").over(own).alias("_all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in quantiles.items()]))
    bins = bins.select("*", wanted.alias("_q")).withColumn("_rank", F.greatest(F.ceil(F.col("_q.share") * F.col("_all")), F.lit(1)))
    bins = bins.where((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
    bins = bins.select(*[c.alias(f"_g{i}") for i, c in enumerate(groups)], F.col("_bin").alias("_b"), F.col("_q.name").alias("_name"), (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_in_bin"))
    same = reduce(and_, [c.eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(groups)], F.col("_bin") == F.col("_b"))
    single = binned.join(bins, same).groupBy(*groups, "_name", "_in_bin", "_value").agg(F.count("*").alias("_n"))
    single = single.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*groups, "_name").orderBy("_value")))
    found = single.where((F.col("_in_bin") <= F.col("_upto")) & (F.col("_in_bin") > F.col("_upto") - F.col("_n")))
    return found.groupBy(*groups).agg(*[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in quantiles])
