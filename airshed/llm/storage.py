"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's checkpoint folder (``spark.checkpoint.dir``).

    A local session without that setting gets a temporary folder; on a cluster it is an error,
    because executors don't see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet in the shared folder and read it back, which cuts its lineage."""
    spark = frame.sparkSession
    folder = shared_folder(spark)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
