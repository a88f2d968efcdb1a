"""Threshold, persistence and population-exposure operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exceedance_count(value: str, at_least: float) -> Column:
    """Aggregate: rows whose value is at least ``at_least`` (0 when none)."""
    return F.count_if(F.col(value) >= F.lit(at_least))


def persistence_label(mean: str | Column, above: float) -> Column:
    """``Persistent`` when the mean is strictly above ``above``."""
    m = F.col(mean) if isinstance(mean, str) else mean
    return F.when(m > F.lit(above), F.lit("Persistent")).otherwise(F.lit("Not Persistent"))


def exposure_burden(days: str | Column, population: str | Column) -> Column:
    """Millions of person-days of exposure; missing days count as zero."""
    d = F.col(days) if isinstance(days, str) else days
    p = F.col(population) if isinstance(population, str) else population
    return F.coalesce(d, F.lit(0)) * p / F.lit(1e6)


def population_ratios(df: DataFrame, amount: str, population: str, household_size: float) -> DataFrame:
    """Adds households and per-capita / per-household rates of ``amount``.

    Division by zero or NULL gives NULL; the rates are rounded half-up to 4
    and 2 places.
    """
    households = F.try_divide(F.col(population), F.lit(float(household_size)))
    return (
        df.withColumn("households", households)
        .withColumn(
            "per_capita_vehicles",
            F.round(F.try_divide(F.col(amount).cast("double"), F.col(population)), 4),
        )
        .withColumn(
            "vehicles_per_hh",
            F.round(F.try_divide(F.col(amount).cast("double"), F.col("households")), 2),
        )
    )
