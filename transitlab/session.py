"""Where jobs keep the files they write.

Jobs that write a table, a model or a stream checkpoint put it in a fresh folder
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster must be shared storage that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh temporary folder, which is then set
    as its checkpoint folder; any other session without one is an error, since a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="transitlab-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this call, for the outputs of one run of ``job``.

    Nothing is created here; Spark's writers create the folder on first use.
    """
    return f"{work_dir(spark)}/transitlab-runs/{job}-{uuid.uuid4().hex[:16]}"
