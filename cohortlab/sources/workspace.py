"""Shared folders for jobs that write: checkpoints, warehouse tables, files.

Every location derives from the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage.  A local session may leave it unset; a
folder under its warehouse directory is taken instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlab import __version__

_SUBDIR = "cohortlab"


def workspace_root(spark: SparkSession) -> str:
    """Root folder for this library's outputs and streaming checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/") + "/" + _SUBDIR


def source_tag(source_dir: str) -> str:
    """Stable short name for a source folder, so reruns hit the same target."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Fixed folder of a job for one source and library version.

    A rerun with the same version resumes or replaces its contents; a new
    version starts a fresh folder, so streaming state and table layouts
    written by an older version are never read by a newer one.
    """
    return f"{workspace_root(spark)}/{job}/{source_tag(source_dir)}-v{__version__}"


def run_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of a job."""
    return f"{workspace_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows stored in a fresh folder of the job, and read back from there."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
