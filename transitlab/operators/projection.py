"""Projections by name and by position."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from transitlab.functions.columns import col


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*[col(c) for c in columns])


def select_by_position(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Keep the columns at 0-based positions ``start`` up to, not including, ``stop``."""
    names = df.columns[start:stop]
    if not names:
        raise ValueError(f"no columns at positions {start} to {stop} of {len(df.columns)}")
    return select_columns(df, names)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the table lacks are ignored."""
    drop = set(columns)
    return select_columns(df, [c for c in df.columns if c not in drop])


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows, or the ``n`` smallest by ``order_by`` (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*[col(c).asc() for c in order_by])
    return df.limit(n)
