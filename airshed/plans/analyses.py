"""The ten market-fit analyses.

Each function takes raw DataFrames (as loaded by ``airshed.sources``) and
returns a lazy result DataFrame.  Text dates are parsed by the shared date
rule inside the plan; every other value is used as stored.  Defaults are
the market-fit study's own constants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.categories import DISEASES, METROS, SOUTH
from airshed.functions.dates import day_type, parse_date
from airshed.operators import exposure, ranking, stats, timeseries

READING_DATE = "reading_date"


def dated(aqi: DataFrame) -> DataFrame:
    """Bulletins with ``reading_date``: the text date parsed by the date rule."""
    return aqi.withColumn(READING_DATE, parse_date("date", aqi.schema["date"].dataType))


def onset_dated(idsp: DataFrame) -> DataFrame:
    """Outbreak reports with ``onset_date``: the parsed start date."""
    return idsp.withColumn(
        "onset_date", parse_date("outbreak_starting_date", idsp.schema["outbreak_starting_date"].dataType)
    )


def area_ranking(
    aqi: DataFrame,
    start: str = "2024-12-01",
    end: str = "2026-05-31",
    k: int = 5,
    by: str = "count",
    ascending: bool = True,
) -> DataFrame:
    """Areas ranked by observation count (default) or mean index in a date range.

    Both ends of the range are included and NULL values are dropped before
    counting.  Ties go to the area name, NULL first.
    """
    rows = dated(aqi).where(
        F.col(READING_DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("aqi_value").isNotNull()
    )
    groups = rows.groupBy("area").agg(
        F.avg("aqi_value").alias("_mean"), F.count(F.lit(1)).alias("observation_count")
    )
    sort_col = "observation_count" if by == "count" else "_mean"
    order = F.asc(sort_col) if ascending else F.desc(sort_col)
    top = ranking.top_k(groups, [order, F.asc_nulls_first("area")], k)
    return top.select("area", F.round("_mean", 2).alias("avg_aqi"), "observation_count")


def pollutant_extremes(
    aqi: DataFrame, states: Sequence[str] = SOUTH, since_year: int | None = 2022, k: int = 2
) -> DataFrame:
    """The k most and k least frequent pollutant labels per state.

    Labels are opaque text and NULL is a label that takes a rank but adds
    no text.  ``since_year=None`` keeps every dated row.
    """
    rows = dated(aqi).where(F.col("state").isin(*states) & F.col(READING_DATE).isNotNull())
    if since_year is not None:
        rows = rows.where(F.year(READING_DATE) >= since_year)
    ranks = ranking.frequency_ranks(rows, ["state"], "prominent_pollutants")
    return ranks.groupBy("state").agg(
        ranking.ordered_list("prominent_pollutants", "rank_desc", k).alias("top_2_pollutants"),
        ranking.ordered_list("prominent_pollutants", "rank_asc", k).alias("bottom_2_pollutants"),
    )


def weekend_effect(aqi: DataFrame, areas: Sequence[str] | None = METROS, months: int = 12) -> DataFrame:
    """Weekday and weekend mean index over the latest ``months`` months.

    The window ends at the latest parsed date of the whole table.
    ``areas=None`` compares every non-NULL area.
    """
    d = dated(aqi)
    recent = timeseries.trailing_period(d, READING_DATE, months)
    rows = recent.where(F.col("aqi_value").isNotNull())
    rows = rows.where(F.col("area").isin(*areas)) if areas is not None else rows.where(F.col("area").isNotNull())
    contrast = timeseries.segment_contrast(
        rows, ["area"], day_type(READING_DATE), "aqi_value", "Weekday", "Weekend"
    )
    return contrast.select(
        "area",
        F.round("base_avg", 2).alias("weekday_avg_aqi"),
        F.round("other_avg", 2).alias("weekend_avg_aqi"),
        F.round("drop_pct", 2).alias("improvement_pct"),
    )


def top_states(aqi: DataFrame, k: int = 10) -> DataFrame:
    """The k states monitoring most distinct areas, with rank 1..k."""
    top = ranking.top_by_coverage(aqi, "state", "area", k, "distinct_areas")
    return top.withColumn(
        "coverage_rank",
        F.row_number().over(Window.orderBy(F.desc("distinct_areas"), F.asc_nulls_first("state"))),
    )


def worst_months(aqi: DataFrame, n_states: int = 10) -> DataFrame:
    """How many of the best-monitored states peak in each calendar month.

    Coverage counts distinct areas over all rows.  The chosen states (at
    most ``n_states`` rows, so broadcast) filter the readings by a semi join.
    """
    chosen = ranking.top_by_coverage(aqi, "state", "area", n_states).select("state")
    rows = dated(aqi).join(F.broadcast(chosen), "state", "left_semi")
    profile = timeseries.seasonal_profile(rows, ["state"], READING_DATE, "aqi_value")
    peaks = ranking.peak_per_group(profile, ["state"], "avg_value", "month")
    return (
        peaks.groupBy("month")
        .agg(F.count(F.lit(1)).alias("state_count"))
        .orderBy(F.desc("state_count"), F.asc("month"))
    )


def status_breakdown(
    aqi: DataFrame, area: str | None = "Bengaluru", start: str = "2025-03-01", end: str = "2025-05-31"
) -> DataFrame:
    """Rows per stored status for one area (or, with ``area=None``, per area)."""
    rows = dated(aqi).where(
        F.col(READING_DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("air_quality_status").isNotNull()
    )
    if area is None:
        return (
            rows.where(F.col("area").isNotNull())
            .groupBy("area", "air_quality_status")
            .agg(F.count(F.lit(1)).alias("days"))
        )
    return rows.where(F.col("area") == area).groupBy("air_quality_status").agg(F.count(F.lit(1)).alias("days"))


def area_severity(
    aqi: DataFrame, unhealthy_from: float = 151, persistent_above: float = 100, min_obs: int = 10
) -> DataFrame:
    """Per area in one aggregation: n, mean, slope, unhealthy rows, label."""
    rows = dated(aqi).where(F.col("area").isNotNull())
    per_area = rows.groupBy("area").agg(
        F.count("aqi_value").alias("n"),
        F.count(F.when(F.col(READING_DATE).isNotNull(), F.col("aqi_value"))).alias("dated_n"),
        F.avg("aqi_value").alias("avg_aqi"),
        stats.trend_slope("aqi_value", READING_DATE).alias("slope"),
        exposure.exceedance_count("aqi_value", unhealthy_from).alias("unhealthy_days"),
    )
    return per_area.where(F.col("n") >= min_obs).withColumn(
        "persistent_status", exposure.persistence_label("avg_aqi", persistent_above)
    )


def severity_map(
    aqi: DataFrame, unhealthy_from: float = 151, persistent_above: float = 100, min_obs: int = 10, k: int = 10
) -> DataFrame:
    """The k areas with highest mean index, with slope, label and unhealthy rows."""
    per_area = area_severity(aqi, unhealthy_from, persistent_above, min_obs)
    top = ranking.top_k(per_area, [F.desc("avg_aqi"), F.asc("area")], k)
    return top.select("area", "avg_aqi", "slope", "persistent_status", "unhealthy_days")


def monthly_cases(idsp: DataFrame, diseases: Sequence[str] | None = DISEASES) -> DataFrame:
    """Cases (``x``) of the chosen diseases per state and month of onset."""
    totals = timeseries.monthly_event_totals(
        onset_dated(idsp), ["state"], "onset_date", "cases", "disease_illness_name", diseases
    )
    return totals.withColumnRenamed("total", "x")


def monthly_index(aqi: DataFrame, spike_above: float = 200) -> DataFrame:
    """Mean index (``y``), readings and spikes per state and month."""
    return timeseries.monthly_level_and_spikes(dated(aqi), ["state"], READING_DATE, "aqi_value", spike_above)


def health_correlation(
    aqi: DataFrame, idsp: DataFrame, diseases: Sequence[str] = DISEASES, method: str = "mixed"
) -> DataFrame:
    """Per state and overall, monthly cases against monthly mean index.

    Only state-months present in both series count.  The ``Overall`` row is
    always present: summed covariances over summed deviation products of
    the qualifying states, NULL when none qualifies.
    """
    return stats.correlation_with_overall(health_moments(aqi, idsp, diseases, method), "state")


def health_moments(
    aqi: DataFrame, idsp: DataFrame, diseases: Sequence[str] = DISEASES, method: str = "mixed"
) -> DataFrame:
    """Per qualifying state: moments of monthly cases against monthly mean index."""
    x = monthly_cases(idsp, diseases).select("state", "year", "month", "x")
    y = monthly_index(aqi).select("state", "year", "month", F.col("avg_value").alias("y"))
    merged = timeseries.align_monthly(x, y, ["state"])
    return stats.qualifying(stats.grouped_moments(merged, ["state"], "x", "y", method))


def monthly_registrations(vahan: DataFrame) -> DataFrame:
    """Registrations per state and month with growth over the previous month."""
    return timeseries.period_growth(vahan, ["state"], ["year", "month"], "value")


def spikes_and_growth(aqi: DataFrame, vahan: DataFrame, spike_above: float = 200) -> DataFrame:
    """State-months present in both series, with spikes and growth (NULL to 0).

    Growth is computed on the full registration series before the join.
    """
    growth = monthly_registrations(vahan).select("state", "year", "month", "growth")
    spikes = monthly_index(aqi, spike_above).select("state", "year", "month", "spikes")
    merged = timeseries.align_monthly(spikes, growth, ["state"])
    return merged.withColumn("growth", F.coalesce(F.col("growth"), F.lit(0.0)))


def vehicle_growth_correlation(
    aqi: DataFrame, vahan: DataFrame, spike_above: float = 200, method: str = "mixed"
) -> DataFrame:
    """One pooled coefficient of monthly spikes against registration growth.

    No row is returned when either series is constant or empty.
    """
    merged = spikes_and_growth(aqi, vahan, spike_above)
    return stats.pooled_correlation(merged, "spikes", "growth", method)


def market_measures(
    aqi: DataFrame,
    vahan: DataFrame,
    population: DataFrame,
    year: int | None = 2025,
    high_above: float = 150,
    household_size: float = 4.5,
) -> DataFrame:
    """Population, registrations, high-index days and ratios per state.

    With ``year=None`` every year is measured and ``year`` becomes a key.
    Population sums the year's ``Total`` rows (in thousands) times 1000;
    a state needs both population and registrations; high days join
    optionally.  Population has one row per state and year, so it is
    broadcast.
    """
    keys = ["state"] if year is not None else ["state", "year"]
    days_rows = dated(aqi).withColumn("year", F.year(READING_DATE))
    if year is not None:
        days_rows = days_rows.where(F.col("year") == year)
    pop = timeseries.annual_total(population, keys, "value", "population", year, F.col("gender") == "Total", 1000.0)
    vehicles = timeseries.annual_total(vahan, keys, "value", "total_vehicles", year)
    high = timeseries.exceedance_days(days_rows, keys, READING_DATE, "aqi_value", high_above)
    joined = vehicles.join(F.broadcast(pop), keys, "inner").join(high, keys, "left")
    joined = joined.withColumn("high_aqi_days", F.coalesce(F.col("high_days"), F.lit(0)).cast("bigint"))
    joined = joined.withColumn("aqi_burden", exposure.exposure_burden("high_days", "population"))
    return exposure.population_ratios(joined, "total_vehicles", "population", household_size)


MARKET_COLUMNS = (
    "state",
    "total_vehicles",
    "population",
    "per_capita_vehicles",
    "aqi_burden",
    "households",
    "vehicles_per_hh",
)


def market_size(
    aqi: DataFrame,
    vahan: DataFrame,
    population: DataFrame,
    year: int = 2025,
    high_above: float = 150,
    household_size: float = 4.5,
    k: int | None = 10,
) -> DataFrame:
    """States ranked by population-weighted exposure to high-index days.

    ``k=None`` returns every state that has both population and vehicles.
    """
    measures = market_measures(aqi, vahan, population, year, high_above, household_size)
    out = measures.select(*MARKET_COLUMNS)
    if k is None:
        return out
    return ranking.top_k(out, [F.desc_nulls_last("aqi_burden"), F.asc("state")], k)


def market_size_by_year(
    aqi: DataFrame, vahan: DataFrame, population: DataFrame, high_above: float = 150, household_size: float = 4.5
) -> DataFrame:
    """Market measures for every (state, year) with population and vehicles."""
    measures = market_measures(aqi, vahan, population, None, high_above, household_size)
    return measures.select(
        "state",
        "year",
        "total_vehicles",
        "population",
        "high_aqi_days",
        "per_capita_vehicles",
        "aqi_burden",
        "households",
        "vehicles_per_hh",
    )


def _rank_pct(c: str) -> F.Column:
    """Percent rank of ``c`` among the rows where it is not NULL (NULL elsewhere)."""
    w = Window.partitionBy(F.col(c).isNull()).orderBy(F.col(c))
    return F.when(F.col(c).isNotNull(), F.percent_rank().over(w))


def state_demand_score(
    aqi: DataFrame,
    idsp: DataFrame,
    vahan: DataFrame,
    population: DataFrame,
    year: int = 2025,
    high_above: float = 150,
    household_size: float = 4.5,
    diseases: Sequence[str] = DISEASES,
) -> DataFrame:
    """One ranked demand score per state, to order market entry.

    Three measures per state, each turned into a percent rank among the
    states that have it (0 for the lowest, 1 for the highest, ties equal):
    exposure burden and vehicles per household (unrounded, so close
    states stay apart) in ``year`` as in the market measures, and the
    correlation of monthly outbreak cases with
    the monthly mean index over all months.  ``demand_score`` is the mean
    of the ranks a state has, so a state without a health correlation is
    scored on the other two.  States need population and vehicles.
    ``demand_rank`` orders by score, then state name.  Everything before
    the ranking is aggregated to one row per state, so the ranking windows
    hold one row per state and nothing more.
    """
    measures = market_measures(aqi, vahan, population, year, high_above, household_size).select(
        "state",
        "aqi_burden",
        F.try_divide(F.col("total_vehicles").cast("double"), F.col("households")).alias("vehicles_per_hh"),
    )
    health = stats.grouped_correlation(health_moments(aqi, idsp, diseases)).select(
        "state", F.col("correlation").alias("health_correlation")
    )
    scored = measures.join(health, "state", "left")
    ranks = {"burden_rank_pct": "aqi_burden", "vehicles_rank_pct": "vehicles_per_hh", "health_rank_pct": "health_correlation"}
    for name, measure in ranks.items():
        scored = scored.withColumn(name, _rank_pct(measure))
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in ranks), F.lit(0.0))
    present = sum((F.col(n).isNotNull().cast("int") for n in ranks), F.lit(0))
    scored = scored.withColumn("demand_score", F.try_divide(total, present.cast("double")))
    order = Window.orderBy(F.desc_nulls_last("demand_score"), F.asc_nulls_first("state"))
    return scored.withColumn("demand_rank", F.row_number().over(order)).select(
        "state",
        "aqi_burden",
        "vehicles_per_hh",
        "health_correlation",
        *ranks,
        "demand_score",
        "demand_rank",
    )
