"""Outbreaks in relation to bad air, and outbreaks that rise above their usual level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.categories import DISEASES
from airshed.operators import timeseries
from airshed.plans.analyses import READING_DATE, dated, onset_dated


def state_episodes(aqi: DataFrame, at_least: float = 201) -> DataFrame:
    """Every run of consecutive days on which a state's mean index reaches ``at_least``."""
    rows = dated(aqi).where(F.col("state").isNotNull())
    days = timeseries.daily_series(rows, ["state"], READING_DATE, "aqi_value").where(F.col("day_mean") >= at_least)
    runs = timeseries.consecutive_runs(days, ["state"], READING_DATE)
    return (
        runs.groupBy("state", "run_id")
        .agg(
            F.min(READING_DATE).alias("episode_start"),
            F.max(READING_DATE).alias("episode_end"),
            F.count("*").cast("int").alias("days"),
            F.avg("day_mean").alias("mean_aqi"),
        )
        .drop("run_id")
    )


def episode_health_followup(
    aqi: DataFrame, idsp: DataFrame, at_least: float = 201, days: int = 14, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Cases of ``diseases`` in the ``days`` days before and from the start of each state's bad-air episodes.

    A report counts by its outbreak's start date, once for every episode whose days hold it.  Episodes and
    reported cases become one series of days per state, and windows over it add up the cases around each episode's
    start, so no episode is compared with the reports one by one.
    """
    episodes = state_episodes(aqi, at_least)
    reports = onset_dated(idsp).where(F.col("disease_illness_name").isin(*diseases) & F.col("onset_date").isNotNull())
    cases = (
        reports.where(F.col("state").isNotNull())
        .groupBy("state", F.col("onset_date").alias("day"))
        .agg(F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"))
    )
    series = cases.unionByName(episodes.withColumn("day", F.col("episode_start")), allowMissingColumns=True)
    by_day = Window.partitionBy("state").orderBy(F.unix_date("day"))

    def total(first: int, last: int) -> Column:
        return F.coalesce(F.sum("cases").over(by_day.rangeBetween(first, last)), F.lit(0))

    counted = series.withColumn("cases_before", total(-days, -1)).withColumn("cases_after", total(0, days - 1))
    return counted.where(F.col("episode_start").isNotNull()).select(*episodes.columns, "cases_before", "cases_after")


def outbreak_case_crossover(idsp: DataFrame, aqi: DataFrame, lags: int = 14, diseases: Sequence[str] = DISEASES) -> DataFrame:
    """Air on the days before outbreaks, against the same weekdays of the same month, per disease and lag in days.

    Outbreaks are counted per state, disease and start date, and the air is one mean per state and date with the mean of
    its control days beside it, so an outbreak meets one row per lag and never its control days themselves.
    """
    days = timeseries.daily_series(dated(aqi).where(F.col("state").isNotNull()), ["state"], READING_DATE, "aqi_value")
    alike = Window.partitionBy("state", F.trunc(READING_DATE, "month"), F.dayofweek(READING_DATE))
    air = days.select(
        "state",
        F.col(READING_DATE).alias("day"),
        F.col("day_mean").alias("air"),
        F.try_divide(F.sum("day_mean").over(alike) - F.col("day_mean"), F.count("*").over(alike) - 1).alias("control"),
    ).where(F.col("control").isNotNull())
    outbreak = ["state", F.col("disease_illness_name").alias("disease"), F.col("onset_date").alias("start")]
    started = onset_dated(idsp).where(F.col("disease_illness_name").isin(*diseases)).select("outbreak_id", *outbreak).dropna().distinct()
    lag = F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag_days")
    cases = started.groupBy("state", "disease", "start").agg(F.count("*").alias("n")).select("*", lag)
    met = cases.withColumn("day", F.date_sub("start", F.col("lag_days"))).join(air, ["state", "day"])
    # The calendar and the number of states bound the rows of a disease and lag.
    group = Window.partitionBy("disease", "lag_days")
    gap = F.col("air") - F.col("control")
    excess = F.sum(F.col("n") * gap).over(group) / F.sum("n").over(group)
    spread = F.sum(F.col("n") * F.pow(F.col("gap") - F.col("excess"), 2))
    total = F.sum("n")
    result = met.withColumns({"gap": gap, "excess": excess}).groupBy("disease", "lag_days").agg(
        total.alias("outbreaks"),
        (F.sum(F.col("n") * F.col("air")) / total).alias("case_aqi"),
        F.first("excess").alias("excess"),
        F.when(total > 1, F.sqrt(spread / F.nullif(total - 1, F.lit(0)) / total)).alias("std_error"),
    )
    every = idsp.sparkSession.createDataFrame([(d,) for d in diseases], "disease string").select("disease", lag)
    return every.join(result, ["disease", "lag_days"], "left").fillna(0, ["outbreaks"])


def iso_week_number(year: str, week: str) -> Column:
    """Weeks since the one of 1 January 1970, for an ISO year and week: consecutive across years of 52 and 53 weeks."""
    # The fourth of January always lies in week 1, and day 0 was a Thursday.
    first = F.floor((F.unix_date(F.make_date(F.col(year), F.lit(1), F.lit(4))) + 3) / 7)
    return (first + F.col(week) - 1).cast("int")


def outbreak_weekly_surges(idsp: DataFrame, weeks: int = 8, at_least: int = 3, times: float = 2) -> DataFrame:
    """New outbreaks per state, disease and ISO week, against the mean of the ``weeks`` weeks before.

    An outbreak is new in the earliest week that reports it; follow-ups and repeats don't count again.  Weeks
    without new outbreaks count as 0 in the baseline and have no row.  A surge has ``at_least`` new outbreaks
    and more than ``times`` the baseline.  The table's first ``weeks`` weeks have no baseline.
    """
    reports = idsp.select(
        F.lower(F.trim("state")).alias("state"),
        F.lower(F.trim("disease_illness_name")).alias("disease"),
        "outbreak_id",
        F.struct(iso_week_number("year", "week").alias("number"), "year", "week").alias("at"),
    )
    start = reports.select(F.min("at.number")).scalar()
    named = reports.where((F.col("state") != "") & (F.col("disease") != ""))
    new = named.groupBy("state", "disease", "outbreak_id").agg(F.min("at").alias("at"))
    weekly = new.groupBy("state", "disease", "at").agg(F.count("*").alias("new_outbreaks"))
    before = Window.partitionBy("state", "disease").orderBy("at.number").rangeBetween(-weeks, -1)
    mean = F.coalesce(F.sum("new_outbreaks").over(before), F.lit(0)) / weeks
    baseline = F.when(F.col("at.number") - start >= weeks, mean)
    surge = (F.col("new_outbreaks") >= at_least) & (F.col("new_outbreaks") > times * F.col("baseline"))
    return weekly.withColumn("baseline", baseline).select(
        "state",
        "disease",
        "at.year",
        "at.week",
        "new_outbreaks",
        "baseline",
        F.when(F.col("baseline").isNotNull(), surge).alias("surge"),
    )
