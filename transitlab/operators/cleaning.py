"""Row filters, constant-column pruning, null filling, the label join and error bounds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.functions.columns import canonical_text, col, field_types, is_fractional, is_numeric
from transitlab.functions.expressions import add_as_double, not_equal_keep_null
from transitlab.operators.projection import select_columns


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Remove rows whose ``column`` equals ``value`` exactly; null rows stay.

    The predicate is a plain column expression, so it reaches the Parquet scan
    as a pushed filter.
    """
    return df.filter(not_equal_keep_null(column, value))


def _as_literal_type(name: str, data_type: T.DataType) -> Column:
    """The column's values in a type whose collected values give equal literals."""
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(col(name))  # local time is ambiguous when clocks are set back
    plain = is_numeric(data_type) or isinstance(data_type, (T.StringType, T.BooleanType, T.DateType))
    return col(name) if plain else canonical_text(name, data_type)


def constant_columns(df: DataFrame, columns: Iterable[str] | None = None) -> list[str]:
    """Names of the columns that hold exactly one distinct value, null being a value.

    NaN is one value and -0.0 equals 0.0; an empty table has no constant column.
    A column is constant when no row differs from the first one read, so a single
    pass compares each value with that row's. This is an action (eager).
    """
    types = field_types(df)
    names = list(df.columns if columns is None else columns)
    if not names:
        return []
    values = [_as_literal_type(c, types[c]) for c in names]
    one = df.select(*[v.alias(f"v{i}") for i, v in enumerate(values)]).first()
    if one is None:
        return []
    row = df.agg(*[F.max(~v.eqNullSafe(F.lit(one[i]))).alias(f"d{i}") for i, v in enumerate(values)]).first()
    return [c for i, c in enumerate(names) if row[i] is False]


def drop_constant_columns(df: DataFrame, protect: Iterable[str] = ()) -> DataFrame:
    """Remove every column with one distinct value (null counting), keeping order.

    Columns in ``protect`` always stay. Runs one aggregation job (eager) to find
    the constant columns; the returned DataFrame is lazy.
    """
    keep = set(protect)
    candidates = [c for c in df.columns if c not in keep]
    gone = set(constant_columns(df, candidates))
    return select_columns(df, [c for c in df.columns if c not in gone])


def fill_numeric_nulls(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null and NaN with ``value`` in numeric columns, keeping each type.

    Text and other non-numeric columns keep their nulls.
    """
    out = []
    for name, dt in field_types(df).items():
        c = col(name)
        if is_fractional(dt):
            out.append(F.coalesce(F.nanvl(c, F.lit(value)), F.lit(value)).cast(dt).alias(name))
        elif is_numeric(dt):
            out.append(F.coalesce(c, F.lit(value).cast(dt)).alias(name))
        else:
            out.append(c.alias(name))
    return df.select(*out)


def split_features_labels(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Split vertically: (every column but the label, key and label)."""
    features = select_columns(df, [c for c in df.columns if c != label])
    labels = select_columns(df, [key, label])
    return features, labels


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``, emitted once and first, then left and right columns.

    Every pair of rows with equal non-null keys gives one row, so a key on k rows
    of both sides gives k*k rows. Spark picks the strategy: a broadcast when a
    side is known to be small, otherwise a sort-merge join whose skewed key
    partitions adaptive execution splits.
    """
    return left.join(right, on=key, how="inner")


def add_error_bounds(
    df: DataFrame,
    value: str,
    upper_error: str,
    lower_error: str,
    upper_name: str | None = None,
    lower_name: str | None = None,
) -> DataFrame:
    """Append ``value + upper_error`` then ``value + lower_error`` (the lower error is signed)."""
    upper_name = upper_name or f"{value}_max"
    lower_name = lower_name or f"{value}_min"
    return df.withColumns({upper_name: add_as_double(value, upper_error), lower_name: add_as_double(value, lower_error)})
