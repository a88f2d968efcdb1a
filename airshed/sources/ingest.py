"""Typed ingest of the raw tables, with a quarantine for unusable rows.

Each ``*_checked`` function adds the parsed columns and an array of reasons
why a row cannot be used.  ``split`` turns that into the typed table (rows
without reasons, reason column dropped) and the quarantine (rows with at
least one reason).  Together they hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import parse_date
from airshed.sources.store import publish

REASONS = "reasons"

AQI_COLUMNS = (
    "date",
    "state",
    "area",
    "number_of_monitoring_stations",
    "prominent_pollutants",
    "aqi_value",
    "air_quality_status",
    "note",
    "received_at",
)
IDSP_COLUMNS = (
    "outbreak_id",
    "year",
    "week",
    "outbreak_starting_date",
    "reporting_date",
    "state",
    "district",
    "disease_illness_name",
    "status",
    "cases",
    "deaths",
)
VAHAN_COLUMNS = ("year", "month", "state", "rto", "vehicle_class", "fuel", "value")
POPULATION_COLUMNS = ("year", "state", "gender", "value")


def blank(c: str | Column) -> Column:
    """True for NULL text or text that is empty after trimming."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == F.lit(""))


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """Array of the reason names whose condition holds (empty if none)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]),
        lambda r: r.isNotNull(),
    )


def aqi_checked(aqi: DataFrame) -> DataFrame:
    """Raw bulletins with ``raw_date`` kept, ``date`` parsed and reasons."""
    parsed = parse_date("date", aqi.schema["date"].dataType)
    return aqi.withColumn("raw_date", F.col("date")).withColumn("date", parsed).withColumn(
        REASONS,
        _reasons(
            (F.col("date").isNull(), "bad_date"),
            (blank("state"), "missing_state"),
            (blank("area"), "missing_area"),
        ),
    )


def idsp_checked(idsp: DataFrame) -> DataFrame:
    """Raw outbreak reports with both dates parsed and reasons."""
    start = parse_date("outbreak_starting_date", idsp.schema["outbreak_starting_date"].dataType)
    report = parse_date("reporting_date", idsp.schema["reporting_date"].dataType)
    return (
        idsp.withColumn("raw_outbreak_starting_date", F.col("outbreak_starting_date"))
        .withColumn("outbreak_starting_date", start)
        .withColumn("reporting_date", report)
        .withColumn(
            REASONS,
            _reasons(
                (F.col("outbreak_starting_date").isNull(), "bad_start_date"),
                (blank("state"), "missing_state"),
            ),
        )
    )


def vahan_checked(vahan: DataFrame) -> DataFrame:
    """Registration counts with reasons for impossible months and values."""
    month = F.col("month")
    value = F.col("value")
    return vahan.withColumn(
        REASONS,
        _reasons(
            (month.isNull() | (month < 1) | (month > 12), "bad_month"),
            (value.isNull(), "missing_value"),
            (value < 0, "negative_value"),
        ),
    )


def population_checked(population: DataFrame) -> DataFrame:
    """Population rows with reasons for unknown genders and missing values."""
    gender = F.col("gender")
    return population.withColumn(
        REASONS,
        _reasons(
            (gender.isNull() | ~gender.isin("Male", "Female", "Total"), "bad_gender"),
            (F.col("value").isNull(), "missing_value"),
        ),
    )


def split(checked: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows) of a checked table."""
    ok = F.size(REASONS) == 0
    valid = checked.where(ok).select(*columns)
    quarantine = checked.where(~ok)
    return valid, quarantine


def aqi_valid(aqi: DataFrame) -> DataFrame:
    """Typed readings: parsed date, state and area present, all else as read."""
    return split(aqi_checked(aqi), AQI_COLUMNS)[0]


def idsp_valid(idsp: DataFrame) -> DataFrame:
    """Typed outbreak reports with a parsed start date and a state."""
    return split(idsp_checked(idsp), IDSP_COLUMNS)[0]


def vahan_valid(vahan: DataFrame) -> DataFrame:
    """Registration counts with a real month and a non-negative value."""
    return split(vahan_checked(vahan), VAHAN_COLUMNS)[0]


def population_valid(population: DataFrame) -> DataFrame:
    """Population rows with a known gender and a value."""
    return split(population_checked(population), POPULATION_COLUMNS)[0]


def write_ingest(checked: DataFrame, columns: tuple[str, ...], root: str, name: str) -> dict[str, int]:
    """Publish the typed table and its quarantine as new versions.

    Each output reads the raw files itself: a second scan costs less than
    keeping the whole table on the executors' disks.  A rerun publishes new
    versions, which replace the previous ones for every reader.
    """
    valid, quarantine = split(checked, columns)
    rows = publish(valid, root, name)
    return {"rows": rows, "quarantined": publish(quarantine, root, f"{name}_quarantine")}
