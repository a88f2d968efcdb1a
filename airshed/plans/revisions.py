"""How monthly figures change after they are first known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import utc_date
from airshed.sources.ingest import aqi_valid


def figure_revisions(aqi: DataFrame, known_after_days: int = 2) -> DataFrame:
    """Each state's monthly mean index as first known and as it stands in the end.

    The first figure of a month is the one that could be computed ``known_after_days`` days after its last day:
    from the lines that had arrived by the end of that day (UTC), with the values then current.  Of several lines
    for a date, state and area, the latest arrival is current, and of equally late ones the greatest value.
    A state-month of which nothing had arrived stays, without a first figure.

    Both values of a key come out of one aggregation, so the table is read once and a key with many lines is
    reduced before the shuffle.
    """
    line = F.struct("received_at", "aqi_value")
    in_time = utc_date("received_at") <= F.date_add(F.last_day("date"), known_after_days)
    values = (
        aqi_valid(aqi)
        .groupBy("date", "state", "area")
        .agg(F.max(F.when(in_time, line)).alias("early"), F.max(line).alias("final"))
    )

    def figures(name: str) -> list[Column]:
        value = F.col(f"{name}.aqi_value")
        return [F.count(value).alias(f"{name}_readings"), F.avg(value).alias(f"{name}_avg")]

    months = values.groupBy("state", F.year("date").alias("year"), F.month("date").alias("month"))
    change = F.try_divide(F.col("final_avg") - F.col("early_avg"), F.col("early_avg")) * 100
    return months.agg(*figures("early"), *figures("final")).withColumn("revision_pct", change)
