"""Typed readings split by month, so that date ranges read only their months.

The table consists of loads, such as one per day of arrival.  Each load is written whole, split by the year
and month of the reading date, and adds files only to the months that it has rows for.  A load that is
run again takes the place of its earlier run; one that was stopped is not visible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.store import publish, read_published

MONTH = ("year", "month")


def write_load(readings: DataFrame, root: str, load: str) -> int:
    """Store typed readings as load ``load`` of the table in ``root``; returns its number of rows."""
    split = readings.withColumns({"year": F.year("date"), "month": F.month("date")})
    return publish(split, root, load, MONTH)


def read_months(
    spark: SparkSession, root: str, loads: Sequence[str], start: str | None = None, end: str | None = None
) -> DataFrame:
    """All readings of the named loads dated from ``start`` to ``end`` (``yyyy-mm-dd``, both included).

    Column ``load`` names each row's load.  Folders of months outside the range are not read.
    """
    tables = [(name, read_published(spark, root, name)) for name in loads]
    missing = [name for name, table in tables if table is None]
    if missing:
        raise ValueError(f"not loaded: {missing}")
    rows = reduce(DataFrame.unionByName, (table.withColumn("load", F.lit(name)) for name, table in tables))
    month = F.col("year") * 100 + F.col("month")
    for day, after in ((start, True), (end, False)):
        if day is not None:
            bound = int(day[:4]) * 100 + int(day[5:7])
            limit = F.lit(day).cast("date")
            rows = rows.where((month >= bound) & (F.col("date") >= limit) if after else (month <= bound) & (F.col("date") <= limit))
    return rows
