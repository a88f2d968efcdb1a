"""Whether an area's air is getting worse or better, seasons and outliers aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.plans.analyses import READING_DATE, dated


def _year_pairs(levels: Column) -> Column:
    """Direction (1, 0, -1) and change per year for every two of the (year, level) structs."""
    return F.flatten(
        F.transform(
            levels,
            lambda a: F.transform(
                F.filter(levels, lambda b: b["year"] > a["year"]),
                lambda b: F.struct(
                    F.signum(b["level"] - a["level"]).cast("int").alias("direction"),
                    ((b["level"] - a["level"]) / (b["year"] - a["year"])).alias("slope"),
                ),
            ),
        )
    )


def _variance(levels: Column) -> Column:
    """Variance of the summed directions if there is no trend; equal levels lower it."""
    values = F.transform(levels, lambda x: x["level"])

    def term(n: Column) -> Column:
        return n * (n - 1) * (2 * n + 5)

    ties = F.transform(F.array_distinct(values), lambda v: term(F.size(F.filter(values, lambda w: w == v))))
    return (term(F.size(values)) - F.aggregate(ties, F.lit(0), lambda a, b: a + b)) / 18


def area_trend_test(aqi: DataFrame, critical: float = 1.96) -> DataFrame:
    """Seasonal Kendall test and Sen's slope (index points a year) per area, from monthly medians.

    A month is compared only with the same month of other years.  The medians come from value counts that are
    combined before the shuffle; what is compared afterwards is one level per area, year and month.
    """
    rows = dated(aqi).where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull() & F.col(READING_DATE).isNotNull())
    year, month = F.year(READING_DATE).alias("year"), F.month(READING_DATE).alias("month")
    levels = rows.groupBy("area", year, month).agg(F.median("aqi_value").alias("level"))
    months = levels.groupBy("area", "month").agg(F.collect_list(F.struct("year", "level")).alias("levels"))
    compared = months.select("area", _year_pairs(F.col("levels")).alias("year_pairs"), _variance(F.col("levels")).alias("variance"))
    variance = F.sum(F.when(F.col("position") == 0, F.col("variance")))
    tested = (
        compared.select("area", "variance", F.posexplode("year_pairs").alias("position", "pair"))
        .groupBy("area")
        .agg(
            F.count("*").alias("pairs"),
            F.median("pair.slope").alias("slope"),
            F.sum("pair.direction").alias("s"),
            variance.alias("v"),
        )
    )
    z = F.when(F.col("s") == 0, F.lit(0.0)).otherwise((F.col("s") - F.signum("s")) / F.sqrt("v"))
    trend = F.when(F.col("z") > critical, "Worsening").when(F.col("z") < -critical, "Improving").otherwise("No clear trend")
    return tested.withColumn("z", z).select("area", "pairs", "slope", "z", trend.alias("trend"))
