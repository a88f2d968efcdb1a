"""Streaming merge of outbreak reports into the current outbreak table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.current import stored_outbreaks, typed_outbreaks, upsert_outbreaks
from airshed.sources.tables import IDSP_RAW


def read_reports(spark: SparkSession, source_dir: str, files_per_trigger: int = 2) -> DataFrame:
    """Stream of raw outbreak reports from files arriving in ``source_dir``."""
    return spark.readStream.schema(IDSP_RAW).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def run_outbreak_upsert(spark: SparkSession, source_dir: str, root: str) -> str:
    """Merge each micro-batch of reports into the stored outbreak table.

    The winner per outbreak is the latest reporting date, then the most
    cases, then a fixed order over the whole row, so an older report that
    arrives late never replaces a newer one and replays change nothing.
    Each micro-batch appends only the records that it changes.
    """
    store_root = os.path.join(root, "current_outbreaks")
    checkpoint = os.path.join(store_root, "_checkpoint")
    reports = typed_outbreaks(read_reports(spark, source_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_outbreaks(batch, os.path.join(store_root, "by_bucket"))

    query = (
        reports.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store_root


def current_outbreaks(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored current outbreak table."""
    table = stored_outbreaks(spark, os.path.join(root, "current_outbreaks", "by_bucket"))
    return None if table is None else table.select(*IDSP_RAW.fieldNames())
