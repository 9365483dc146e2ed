"""One-off conversion of the comma-separated catalogue to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlab.sources.csv import read_csv
from transitlab.sources.parquet import read_parquet, write_parquet


def convert_csv_to_parquet(spark: SparkSession, csv_path: str, out_path: str, replace: bool = False) -> DataFrame:
    """Read text with a header, ``#`` comments and inferred types; write it as Parquet.

    The written table is read back and its row count compared with the text's
    (two counting jobs); a mismatch is an error. Returns the written table.
    """
    text = read_csv(spark, csv_path)
    write_parquet(text, out_path, overwrite=replace)
    written = read_parquet(spark, out_path)
    n_text, n_written = text.count(), written.count()
    if n_text != n_written:
        raise RuntimeError(f"wrote {n_written} rows but the text holds {n_text}")
    return written
