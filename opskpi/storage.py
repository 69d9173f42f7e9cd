"""Where jobs write: folders under the cluster's shared checkpoint location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Only a local session without either gets a fresh temporary folder of its own; a
    cluster session without a shared folder is an error, because a machine-local folder
    is not visible to, or durable across, executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="opskpi-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs; a fresh one per call unless ``run`` names it."""
    return f"{shared_root(spark)}/opskpi/{job}/{run or uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_file(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isFile()


def materialize(
    df: DataFrame, spark: SparkSession, name: str, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the table read back.

    This cuts the lineage: later passes read stored columns (with column pruning)
    instead of recomputing shuffles, and a lost executor costs a re-read, not a rerun. A
    table in a folder of its own goes when the session's process ends.
    """
    path = f"{folder or job_folder(spark, 'stage')}/{name}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    if folder is None:
        fs, made = file_system(spark, path)
        fs.deleteOnExit(made)
    return spark.read.parquet(path)
