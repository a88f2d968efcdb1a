"""Folders for the outputs of jobs.

Each complete write of a table gets a folder of its own, ``<root>/<name>/<version>``.  Spark marks it with a
``_SUCCESS`` file once all rows are there, and readers take the newest marked one: they never see
half a table, and a job that was stopped is simply run again.  Nothing is ever deleted or
overwritten; old versions can be removed by whoever looks after the storage.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on shared storage for job outputs and checkpoints.

    Uses ``spark.airshed.output.dir``, else ``spark.checkpoint.dir`` as it was
    set, so that a later session finds what an earlier one stored (Spark's own
    checkpoint folder below it is new in each session).  Only a local session
    without either gets a fresh private temporary folder, which is then
    also installed as its checkpoint directory.
    """
    sc = spark.sparkContext
    base = (
        spark.conf.get("spark.airshed.output.dir", None)
        or sc.getConf().get("spark.checkpoint.dir")
        or sc.getCheckpointDir()
    )
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        import tempfile

        base = tempfile.mkdtemp(prefix="airshed-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return os.path.join(base, *parts) if parts else base


def files_tag(spark: SparkSession, *paths: str) -> str:
    """A short hash of the names, sizes and times of all files in ``paths``.

    Only the files' listing is read, not their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return f"{int(files.agg(F.sum(each)).first()[0] or 0) & (1 << 64) - 1:016x}"


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest completely written version of a table, or None."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    table = hadoop.Path(os.path.join(root, name))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(table):
        return None
    versions = sorted((f.getPath().getName() for f in files.listStatus(table)), reverse=True)
    return next((v for v in versions if files.exists(hadoop.Path(os.path.join(root, name, v, "_SUCCESS")))), None)


def publish(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the newest version of table ``name``; returns the number of rows written."""
    if partition_by:
        # Files then follow the size of each partition, not the number of tasks.
        df = df.hint("rebalance", *(F.col(c) for c in partition_by))
    path = os.path.join(root, name, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.parquet(path).count()


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete version of a table, or None if there is none."""
    version = latest_version(spark, root, name)
    return None if version is None else spark.read.parquet(os.path.join(root, name, version))
