"""Loading a table by format name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlab.sources.csv import read_csv
from transitlab.sources.parquet import read_parquet

FORMATS = ("csv", "parquet")


def load_by_format(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Load ``path`` as ``csv`` (header, ``#`` comments, inferred types) or ``parquet``.

    The name is case-sensitive; any other name is an error.
    """
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "parquet":
        return read_parquet(spark, path)
    raise ValueError(f"unknown format {fmt!r}: accepted formats are 'csv' and 'parquet'")
