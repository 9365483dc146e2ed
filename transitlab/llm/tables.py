"""Intermediate tables that several steps of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlab.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once, written to the shared checkpoint folder and read back.

    Later steps survive the loss of executors, and their joins know the table's size, so
    Spark broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, for use in ``F.col``."""
    return "`" + name.replace("`", "``") + "`"
