"""Parquet tables, read with their stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlab.session import new_run_dir


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces an existing folder."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df``, computed once, written to a fresh folder of shared storage and read back.

    Later steps then survive the loss of executors, and Spark knows the table's size.
    """
    path = new_run_dir(df.sparkSession, job)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
