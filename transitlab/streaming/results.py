"""The running result of a streaming aggregation, as Parquet.

Spark's complete output mode hands over the whole result after each micro-batch. It is written to a
new folder each time, whose name sorts after all earlier ones, also after a restart or with a new
checkpoint. Readers take the last folder that Spark has marked as finished, so they never see half
a result, and a batch that is run again changes nothing. Nothing is deleted; older folders may be
removed when no reader uses them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def result_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each whole result to a new folder under ``path``."""
    start = time.time_ns()

    def write(result: DataFrame, batch_id: int) -> None:
        result.write.parquet(f"{path}/{start:020d}-{batch_id:012d}")

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The last finished result under ``path``."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    if not found:
        raise FileNotFoundError(f"no finished result in {path}")
    return spark.read.parquet(max(status.getPath().getParent().toString() for status in found))
