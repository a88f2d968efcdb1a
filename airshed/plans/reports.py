"""Further reports over the four tables: series, rankings, checks and profiles.

Like the analyses, each function takes raw DataFrames and returns a lazy
result.  Work over time always aggregates to one row per group and day (or
month, or year) before any window, so windows never see raw bulletin lines
and a hot area cannot pile its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.categories import DISEASES, METROS, STATUSES, band_of, pollutants_in, season_of
from airshed.functions.dates import delay_days, parse_date
from airshed.operators import duplicates, exposure, ranking, stats, timeseries
from airshed.operators.current import latest_outbreaks
from airshed.plans.analyses import READING_DATE, dated, monthly_cases, monthly_index, onset_dated
from airshed.sources.ingest import blank


def _valued(aqi: DataFrame, need_area: bool = True) -> DataFrame:
    """Dated bulletins with a non-NULL value (and area, by default)."""
    rows = dated(aqi).where(F.col("aqi_value").isNotNull() & F.col(READING_DATE).isNotNull())
    return rows.where(F.col("area").isNotNull()) if need_area else rows


# ---------------------------------------------------------------- population


def state_population_totals(population: DataFrame) -> DataFrame:
    """Projected total population per state and year, in people."""
    return (
        population.where(F.col("gender") == "Total")
        .groupBy("state", "year")
        .agg(
            (F.sum("value") * F.lit(1000.0)).alias("population"),
            F.count(F.lit(1)).alias("snapshot_rows"),
        )
    )


def population_yearly_growth(population: DataFrame) -> DataFrame:
    """Total population per state and year with growth over the year before."""
    totals = state_population_totals(population).select("state", "year", "population")
    prev = timeseries.previous_year_value(totals, ["state"], "year", "population", "prev_population")
    return prev.withColumn(
        "growth_pct",
        F.try_divide(F.col("population") - F.col("prev_population"), F.col("prev_population")) * F.lit(100.0),
    )


def population_gender_check(population: DataFrame) -> DataFrame:
    """Sex ratio per state and year and the gap between total and male + female."""
    def part(g: str):
        return F.sum(F.when(F.col("gender") == g, F.col("value")))

    sums = population.groupBy("state", "year").agg(
        part("Male").alias("male"), part("Female").alias("female"), part("Total").alias("total")
    )
    ratio = F.when(F.col("male") != 0, F.try_divide(F.col("female"), F.col("male")) * F.lit(1000.0))
    return sums.withColumn("females_per_1000_males", ratio).withColumn(
        "total_gap", F.col("total") - (F.col("male") + F.col("female"))
    )


# ---------------------------------------------------------------- index by state


def state_high_aqi_days(aqi: DataFrame, above: float = 150) -> DataFrame:
    """Distinct dates per state and year with any reading above ``above``."""
    rows = dated(aqi).withColumn("year", F.year(READING_DATE))
    days = timeseries.exceedance_days(rows, ["state", "year"], READING_DATE, "aqi_value", above)
    return days.withColumnRenamed("high_days", "high_aqi_days")


def state_seasonal_profile(aqi: DataFrame) -> DataFrame:
    """Mean index per state and month of year, pooling years."""
    profile = timeseries.seasonal_profile(dated(aqi), ["state"], READING_DATE, "aqi_value")
    return profile.select("state", "month", F.col("avg_value").alias("avg_aqi"), "readings")


def state_peak_month(aqi: DataFrame) -> DataFrame:
    """Each state's month of year with the highest mean; ties to the smaller month."""
    profile = state_seasonal_profile(aqi)
    return ranking.peak_per_group(profile, ["state"], "avg_aqi", "month").select("state", "month", "avg_aqi")


def state_monthly_aqi_spikes(aqi: DataFrame, above: float = 200) -> DataFrame:
    """Monthly mean index, readings and spikes above ``above`` per state."""
    return monthly_index(aqi, above).select(
        "state", "year", "month", F.col("avg_value").alias("avg_aqi"), "readings", "spikes"
    )


def state_yearly_rank(aqi: DataFrame) -> DataFrame:
    """Dense rank of states by annual mean index within each year.

    The window is partitioned by year over at most one row per state.
    """
    rows = _valued(aqi, need_area=False).where(F.col("state").isNotNull())
    yearly = rows.groupBy("state", F.year(READING_DATE).alias("year")).agg(
        F.avg("aqi_value").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")
    )
    w = Window.partitionBy("year").orderBy(F.desc("avg_aqi"))
    return yearly.select("year", "state", "avg_aqi", "readings", F.dense_rank().over(w).alias("rank"))


def aqi_band_distribution(aqi: DataFrame) -> DataFrame:
    """Readings per state, year and value band, with the band's share."""
    rows = _valued(aqi, need_area=False)
    counts = rows.groupBy("state", F.year(READING_DATE).alias("year"), band_of("aqi_value").alias("band")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    total = F.sum("readings").over(Window.partitionBy("state", "year"))
    return counts.withColumn("share", F.col("readings") / total)


def top_states_by_coverage(aqi: DataFrame, k: int = 10) -> DataFrame:
    """The k states monitoring most distinct areas, ranked 1..k."""
    from airshed.plans.analyses import top_states

    return top_states(aqi, k)


def pollutant_frequency_ranks(aqi: DataFrame) -> DataFrame:
    """Each state's pollutant labels with counts and ranks from both ends."""
    return ranking.frequency_ranks(aqi, ["state"], "prominent_pollutants")


def pollutant_component_counts(aqi: DataFrame, since_year: int = 2022) -> DataFrame:
    """Mentions of each individual pollutant per state, splitting combined labels."""
    rows = dated(aqi).where(
        F.col("prominent_pollutants").isNotNull() & (F.year(READING_DATE) >= since_year)
    )
    named = rows.select("state", pollutants_in("prominent_pollutants").alias("parts")).where(F.size("parts") > 0)
    mentions = named.select("state", F.explode("parts").alias("pollutant")).groupBy("state", "pollutant").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    state_rows = named.groupBy("state").agg(F.count(F.lit(1)).alias("_rows"))
    return mentions.join(state_rows, mentions["state"].eqNullSafe(state_rows["state"])).select(
        mentions["state"], "pollutant", "mentions", (F.col("mentions") / F.col("_rows")).alias("share")
    )


def pollutant_season_mix(aqi: DataFrame) -> DataFrame:
    """Share of each pollutant label by season across the country."""
    rows = dated(aqi).where(F.col(READING_DATE).isNotNull())
    counts = rows.groupBy(season_of(F.month(READING_DATE)).alias("season"), "prominent_pollutants").agg(
        F.count(F.lit(1)).alias("readings")
    )
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(Window.partitionBy("season")))


# ---------------------------------------------------------------- index by area


def weekend_effect_all_areas(aqi: DataFrame, months: int = 12) -> DataFrame:
    """Weekday against weekend mean index for every area over the latest year."""
    from airshed.plans.analyses import weekend_effect

    return weekend_effect(aqi, None, months)


def status_breakdown_by_area(aqi: DataFrame, start: str = "2025-03-01", end: str = "2025-05-31") -> DataFrame:
    """Rows per area and stored status over a date range."""
    from airshed.plans.analyses import status_breakdown

    return status_breakdown(aqi, None, start, end)


def area_yearly_change(aqi: DataFrame) -> DataFrame:
    """Each area's annual mean index with the change from the year before."""
    rows = _valued(aqi)
    yearly = rows.groupBy("area", F.year(READING_DATE).alias("year")).agg(
        F.avg("aqi_value").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")
    )
    prev = timeseries.previous_year_value(yearly, ["area"], "year", "avg_aqi", "prev_avg_aqi")
    return prev.withColumn(
        "change_pct",
        F.try_divide(F.col("avg_aqi") - F.col("prev_avg_aqi"), F.col("prev_avg_aqi")) * F.lit(100.0),
    )


def area_rolling_mean_30d(aqi: DataFrame, days: int = 30) -> DataFrame:
    """Per area and reading day, the mean over the trailing ``days`` calendar days."""
    daily = timeseries.daily_series(_valued(aqi), ["area"], READING_DATE, "aqi_value")
    rolled = timeseries.rolling_window_mean(daily, ["area"], READING_DATE, days)
    return rolled.select(
        "area",
        F.col(READING_DATE).alias("date"),
        "day_mean",
        F.col("window_mean").alias("rolling_mean_30d"),
        F.col("window_rows").alias("rolling_rows"),
    )


def _bad_day_runs(aqi: DataFrame, at_least: float) -> DataFrame:
    daily = timeseries.daily_series(_valued(aqi), ["area"], READING_DATE, "aqi_value")
    bad = daily.where(F.col("day_mean") >= F.lit(at_least))
    return timeseries.consecutive_runs(bad, ["area"], READING_DATE)


def pollution_episodes(aqi: DataFrame, at_least: float = 201) -> DataFrame:
    """Every run of consecutive days whose daily mean reaches ``at_least``."""
    runs = _bad_day_runs(aqi, at_least)
    return runs.groupBy("area", "run_id").agg(
        F.min(READING_DATE).alias("episode_start"),
        F.max(READING_DATE).alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("day_max").alias("peak_aqi"),
        F.avg("day_mean").alias("mean_aqi"),
    ).drop("run_id")


def area_unhealthy_streaks(aqi: DataFrame, at_least: float = 201) -> DataFrame:
    """Each area's longest run of bad days (earliest if tied) and all bad days."""
    episodes = pollution_episodes(aqi, at_least)
    w = Window.partitionBy("area").orderBy(F.desc("days"), F.asc("episode_start"))
    ranked = episodes.withColumn("_rn", F.row_number().over(w)).withColumn(
        "bad_days", F.sum("days").over(Window.partitionBy("area")).cast("bigint")
    )
    return ranked.where(F.col("_rn") == 1).select(
        "area",
        F.col("days").alias("longest_streak_days"),
        F.col("episode_start").alias("streak_start"),
        F.col("episode_end").alias("streak_end"),
        "bad_days",
    )


def area_day_offsets(aqi: DataFrame) -> DataFrame:
    """Each dated reading with its day offset from its area's first date."""
    rows = dated(aqi).where(F.col("area").isNotNull() & F.col(READING_DATE).isNotNull())
    rows = rows.select("area", "state", F.col(READING_DATE).alias("date"), "aqi_value")
    return timeseries.days_since_first(rows, ["area"], "date").select(
        "area", "state", "date", "aqi_value", "first_date", "day_offset"
    )


def area_unhealthy_counts(aqi: DataFrame, at_least: float = 151) -> DataFrame:
    """Per area, readings with a value and rows at or above ``at_least``."""
    return (
        aqi.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count("aqi_value").alias("readings"), exposure.exceedance_count("aqi_value", at_least).alias("unhealthy_rows"))
    )


def area_trend_slopes(aqi: DataFrame, min_obs: int = 10) -> DataFrame:
    """Least-squares trend per area, in index points per day."""
    from airshed.plans.analyses import area_severity

    return area_severity(aqi, min_obs=min_obs).select("area", "n", "dated_n", "avg_aqi", "slope")


def area_coverage_gaps(aqi: DataFrame) -> DataFrame:
    """Per area: reporting span, days reported and the longest silence."""
    days = (
        dated(aqi)
        .where(F.col("area").isNotNull() & F.col(READING_DATE).isNotNull())
        .select("area", F.col(READING_DATE).alias("date"))
        .distinct()
    )
    w = Window.partitionBy("area").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff(F.col("date"), F.lag("date").over(w)) - 1)
    out = gaps.groupBy("area").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return out.withColumn("span_days", span).withColumn(
        "missing_days", (F.col("span_days") - F.col("days_reported")).cast("bigint")
    ).select("area", "first_date", "last_date", "days_reported", "span_days", "missing_days", "longest_gap_days")


def area_spike_anomalies(aqi: DataFrame, z_min: float = 3) -> DataFrame:
    """Readings at least ``z_min`` population deviations above their area's mean."""
    rows = aqi.where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull())
    moments = rows.groupBy("area").agg(F.avg("aqi_value").alias("_mean"), F.stddev_pop("aqi_value").alias("_sd"))
    moments = moments.where(F.col("_sd") > 0)
    z = (F.col("aqi_value") - F.col("_mean")) / F.col("_sd")
    return (
        rows.join(timeseries.sized(moments), "area")
        .withColumn("z", z)
        .where(F.col("z") >= F.lit(z_min))
        .select("area", "state", "date", "aqi_value", "z")
    )


def area_daily_gap_fill(aqi: DataFrame) -> DataFrame:
    """A complete daily series per area, interpolating unreported days.

    Each reported day is paired with the next reported day of its area and
    the days in between are generated from that pair, so every row of the
    output comes from one small pair and no area's series is gathered in one
    place.
    """
    daily = timeseries.daily_series(_valued(aqi), ["area"], READING_DATE, "aqi_value")
    w = Window.partitionBy("area").orderBy(READING_DATE)
    pairs = daily.select(
        "area",
        F.col(READING_DATE).alias("d0"),
        F.col("day_mean").alias("v0"),
        F.lead(READING_DATE).over(w).alias("d1"),
        F.lead("day_mean").over(w).alias("v1"),
    )
    reported = pairs.select("area", F.col("d0").alias("date"), F.col("v0").alias("aqi_value"), F.lit(False).alias("filled"))
    gaps = pairs.where(F.datediff("d1", "d0") > 1)
    filled = gaps.select(
        "area", "d0", "v0", "d1", "v1",
        F.explode(F.sequence(F.date_add("d0", 1), F.date_sub("d1", 1))).alias("date"),
    )
    span = F.datediff("d1", "d0").cast("double")
    offset = F.datediff("date", "d0").cast("double")
    filled = filled.select(
        "area",
        "date",
        (F.col("v0") + (F.col("v1") - F.col("v0")) * offset / span).alias("aqi_value"),
        F.lit(True).alias("filled"),
    )
    return reported.unionByName(filled)


def _interpolated_percentile(hist: DataFrame, p: float) -> F.Column:
    """Aggregate over one area's value histogram: the p-th percentile.

    Position h = 1 + p (n - 1) in the sorted values; the result interpolates
    between the values at ranks floor(h) and ceil(h).
    """
    h = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
    lo = F.floor(h)
    hi = F.ceil(h)
    v_lo = F.min(F.when(F.col("cum") >= lo, F.col("aqi_value")))
    v_hi = F.min(F.when(F.col("cum") >= hi, F.col("aqi_value")))
    frac = F.first(h - lo)
    return v_lo + (v_hi - v_lo) * frac


def area_percentiles_exact(aqi: DataFrame, percentiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact interpolated percentiles of the index per area.

    Values are first counted per (area, value), which Spark combines
    map-side; ranks are then running sums over each area's distinct values.
    No area's raw rows are ever gathered into one task.
    """
    rows = aqi.where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull())
    hist = rows.groupBy("area", "aqi_value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("area").orderBy("aqi_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("cnt").over(w)).withColumn(
        "n", F.sum("cnt").over(Window.partitionBy("area"))
    )
    aggs = [_interpolated_percentile(hist, p).alias(f"p{int(round(p * 100))}") for p in percentiles]
    return hist.groupBy("area").agg(F.first("n").alias("n"), *aggs, F.max("aqi_value").alias("max_aqi"))


def metro_vs_other_monthly(aqi: DataFrame, metros: Sequence[str] = METROS) -> DataFrame:
    """Monthly mean index of the metro areas against all other areas."""
    rows = _valued(aqi)
    is_metro = F.col("area").isin(*metros)
    out = rows.groupBy(F.year(READING_DATE).alias("year"), F.month(READING_DATE).alias("month")).agg(
        F.avg(F.when(is_metro, F.col("aqi_value"))).alias("metro_avg"),
        F.avg(F.when(~is_metro, F.col("aqi_value"))).alias("other_avg"),
        F.count_if(is_metro).alias("metro_rows"),
        F.count_if(~is_metro).alias("other_rows"),
    )
    return out.withColumn("gap", F.col("metro_avg") - F.col("other_avg"))


def national_worst_days(aqi: DataFrame, above: float = 400, k: int = 20) -> DataFrame:
    """The k dates on which most areas had a reading above ``above``."""
    rows = dated(aqi).where(
        F.col("area").isNotNull() & F.col(READING_DATE).isNotNull() & (F.col("aqi_value") > F.lit(above))
    )
    per_day = rows.groupBy(F.col(READING_DATE).alias("date")).agg(
        F.count_distinct("area").alias("severe_areas"),
        F.count(F.lit(1)).alias("severe_rows"),
        F.max("aqi_value").alias("max_aqi"),
    )
    return ranking.top_k(per_day, [F.desc("severe_areas"), F.asc("date")], k)


# ---------------------------------------------------------------- data quality


def status_consistency_check(aqi: DataFrame) -> DataFrame:
    """Rows whose stored status disagrees with the band of their value."""
    expected = band_of("aqi_value")
    rows = aqi.where(F.col("aqi_value").isNotNull() & F.col("air_quality_status").isNotNull())
    return rows.where(F.lower(F.trim("air_quality_status")) != F.lower(expected)).select(
        "date", "state", "area", "aqi_value", "air_quality_status", expected.alias("expected_status")
    )


def aqi_quality_report(aqi: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Rows affected by each kind of data problem, one row per issue.

    All per-row checks run in one aggregation; exact repeats need a second
    aggregation over all columns.
    """
    d = dated(aqi)
    value = F.col("aqi_value")
    status = F.col("air_quality_status")
    checks = {
        "null_date": F.col("date").isNull(),
        "bad_date": F.col("date").isNotNull() & F.col(READING_DATE).isNull(),
        "null_state": blank("state"),
        "null_area": blank("area"),
        "null_value": value.isNull(),
        "out_of_scale": (value < 0) | (value > 500),
        "status_variant": status.isNotNull() & ~status.isin(*STATUSES),
        "status_mismatch": value.isNotNull()
        & status.isNotNull()
        & (F.lower(F.trim(status)) != F.lower(band_of(value))),
        "late": delay_days(READING_DATE, "received_at") > late_after_days,
    }
    counts = d.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    repeats = duplicates.row_counts(aqi).select(
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeat")
    )
    per_row = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("rows")) for n in checks])
        ).alias("r")
    ).select("r.*")
    repeat_row = repeats.select(F.lit("exact_repeat").alias("issue"), F.col("exact_repeat").cast("bigint").alias("rows"))
    return per_row.unionByName(repeat_row)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: total rows, distinct rows (NULLs equal) and repeats."""
    out = None
    for name, df in tables.items():
        summary = duplicates.row_counts(df).select(
            F.lit(name).alias("table_name"),
            "total_rows",
            "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeat_rows"),
        )
        out = summary if out is None else out.unionByName(summary)
    return out


def late_arrival_report(aqi: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per reading month: rows, late rows and the largest delay in days."""
    rows = dated(aqi).where(F.col(READING_DATE).isNotNull())
    delay = delay_days(READING_DATE, "received_at")
    return rows.groupBy(F.year(READING_DATE).alias("year"), F.month(READING_DATE).alias("month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- outbreaks


def monthly_health_events(idsp: DataFrame, diseases: Sequence[str] = DISEASES) -> DataFrame:
    """Monthly cases of the chosen diseases per state, with report counts."""
    return monthly_cases(idsp, diseases).select(
        "state", "year", "month", F.col("x").alias("health_events"), "reports"
    )


def _disease_names(rows: DataFrame) -> DataFrame:
    """Rows with ``disease``: names merged ignoring case and outer spaces,
    spelled as the most frequent variant (ties to the smallest text)."""
    key = F.lower(F.trim("disease_illness_name"))
    keyed = rows.withColumn("_dkey", key)
    spellings = keyed.groupBy("_dkey", "disease_illness_name").agg(F.count(F.lit(1)).alias("_c"))
    best = spellings.groupBy("_dkey").agg(
        F.min_by("disease_illness_name", F.struct(-F.col("_c"), F.col("disease_illness_name"))).alias("disease")
    )
    return keyed.join(best, "_dkey")


def disease_frequency_ranks(idsp: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the k diseases with most cases, names merged across spellings."""
    rows = _disease_names(idsp.where(F.col("disease_illness_name").isNotNull()))
    totals = rows.groupBy("state", "disease").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"), F.count(F.lit(1)).alias("reports")
    )
    return ranking.top_k_per_group(totals, ["state"], [F.desc("cases"), F.asc("disease")], k)


def disease_seasonality(idsp: DataFrame) -> DataFrame:
    """Cases and reports per disease and calendar month of onset."""
    rows = onset_dated(idsp).where(F.col("onset_date").isNotNull() & F.col("disease_illness_name").isNotNull())
    named = _disease_names(rows)
    return named.groupBy("disease", F.month("onset_date").alias("month")).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"), F.count(F.lit(1)).alias("reports")
    )


def district_outbreak_hotspots(idsp: DataFrame, k: int = 20) -> DataFrame:
    """The k districts with most distinct outbreaks at their current case counts."""
    current = latest_outbreaks(idsp).where(F.col("district").isNotNull())
    per = current.groupBy("state", "district").agg(
        F.count(F.lit(1)).alias("outbreaks"), F.coalesce(F.sum("cases"), F.lit(0)).alias("cases")
    )
    return ranking.top_k(
        per, [F.desc("outbreaks"), F.desc("cases"), F.asc_nulls_first("state"), F.asc_nulls_first("district")], k
    )


def outbreak_counts_by_state_year(idsp: DataFrame) -> DataFrame:
    """Distinct outbreaks, current cases and deaths per state and onset year."""
    current = latest_outbreaks(idsp).where(F.col("outbreak_starting_date").isNotNull())
    return current.groupBy("state", F.year("outbreak_starting_date").alias("year")).agg(
        F.count(F.lit(1)).alias("outbreaks"),
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
    )


def health_correlation_lagged(aqi: DataFrame, idsp: DataFrame, diseases: Sequence[str] = DISEASES) -> DataFrame:
    """Per state, Pearson correlation of a month's index with next month's cases."""
    x = monthly_cases(idsp, diseases).where(F.col("x").isNotNull())
    x = x.select("state", (F.col("year") * 12 + F.col("month") - 1).alias("_m"), "x")
    y = monthly_index(aqi).select("state", (F.col("year") * 12 + F.col("month")).alias("_m"), F.col("avg_value").alias("y"))
    pairs = x.join(y, ["state", "_m"])
    out = stats.sample_pearson(pairs, ["state"], "x", "y", min_n=3, count_name="pairs")
    return out.where(F.col("correlation").isNotNull()).select("state", "pairs", "correlation")


def health_correlation_by_disease(aqi: DataFrame, idsp: DataFrame) -> DataFrame:
    """Per disease, pooled Pearson correlation of monthly cases with mean index."""
    rows = onset_dated(idsp).where(F.col("disease_illness_name").isNotNull())
    x = timeseries.monthly_event_totals(rows, ["disease_illness_name", "state"], "onset_date", "cases")
    x = x.where(F.col("total").isNotNull()).withColumnRenamed("total", "x")
    y = monthly_index(aqi).select("state", "year", "month", F.col("avg_value").alias("y"))
    pairs = x.join(y, ["state", "year", "month"])
    return stats.sample_pearson(pairs, ["disease_illness_name"], "x", "y", min_n=2, count_name="state_months")


# ---------------------------------------------------------------- vehicles


def vehicle_monthly_growth(vahan: DataFrame) -> DataFrame:
    """Monthly registrations per state with growth over the previous month."""
    from airshed.plans.analyses import monthly_registrations

    return monthly_registrations(vahan).select(
        "state",
        "year",
        "month",
        F.col("total").alias("registrations"),
        F.col("prev_total").alias("prev_registrations"),
        "growth",
    )


def vehicle_growth_correlation_by_state(aqi: DataFrame, vahan: DataFrame, spike_above: float = 200) -> DataFrame:
    """Per state, Pearson correlation of monthly spikes with registration growth."""
    from airshed.plans.analyses import spikes_and_growth

    merged = spikes_and_growth(aqi, vahan, spike_above)
    out = stats.sample_pearson(merged, ["state"], "spikes", "growth", min_n=2, count_name="months")
    return out.where(F.col("correlation").isNotNull()).select("state", "months", "correlation")


def vehicle_fuel_mix(vahan: DataFrame) -> DataFrame:
    """Each fuel's share of registrations per state and year."""
    per = vahan.groupBy("state", "year", "fuel").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("registrations"))
    total = F.sum("registrations").over(Window.partitionBy("state", "year"))
    return per.withColumn("share", F.try_divide(F.col("registrations").cast("double"), total.cast("double")))


def vehicle_yoy_growth(vahan: DataFrame) -> DataFrame:
    """Annual registrations per state with growth over the previous year."""
    yearly = vahan.groupBy("state", "year").agg(
        F.sum("value").alias("registrations"), F.count_distinct("month").alias("months_reported")
    )
    prev = timeseries.previous_year_value(yearly, ["state"], "year", "registrations", "prev_registrations")
    return prev.withColumn(
        "yoy_growth",
        F.try_divide(
            (F.col("registrations") - F.col("prev_registrations")).cast("double"),
            F.col("prev_registrations").cast("double"),
        ),
    )


def vehicle_registration_rollup(vahan: DataFrame) -> DataFrame:
    """Totals per year at every level of state, vehicle class and fuel."""
    grouped = vahan.groupingSets(
        [["year", "state", "vehicle_class", "fuel"], ["year", "state", "vehicle_class"], ["year", "state"], ["year"]],
        "year",
        "state",
        "vehicle_class",
        "fuel",
    ).agg(F.sum("value").alias("registrations"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "state_class_fuel")
        .when(F.col("_gid") == 1, "state_class")
        .when(F.col("_gid") == 3, "state")
        .otherwise("total")
    )
    return grouped.select("year", level.alias("level"), "state", "vehicle_class", "fuel", "registrations")


def rto_top_registrations(vahan: DataFrame, k: int = 5) -> DataFrame:
    """The k registering offices with most registrations per state and year."""
    per = vahan.groupBy("state", "year", "rto").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("registrations"))
    return ranking.top_k_per_group(per, ["state", "year"], [F.desc("registrations"), F.asc("rto")], k)


# ---------------------------------------------------------------- dashboard panel


def state_month_panel(aqi: DataFrame, idsp: DataFrame, vahan: DataFrame) -> DataFrame:
    """One row per state-month joining index, disease cases and registrations."""
    keys = ["state", "year", "month"]
    index = state_monthly_aqi_spikes(aqi).where(F.col("state").isNotNull())
    health = monthly_health_events(idsp).select(*keys, "health_events").where(F.col("state").isNotNull())
    vehicles = vehicle_monthly_growth(vahan).select(*keys, "registrations", "growth").where(F.col("state").isNotNull())
    panel = index.join(health, keys, "full_outer").join(vehicles, keys, "full_outer")
    return panel.select(*keys, "avg_aqi", "readings", "spikes", "health_events", "registrations", "growth")


# ---------------------------------------------------------------- launch timing


def area_weekday_profile(aqi: DataFrame, months: int = 12) -> DataFrame:
    """Mean index per area and day of week (1 = Sunday .. 7 = Saturday).

    Uses the latest ``months`` months of the table, like the weekday and
    weekend comparison, but keeps all seven days apart so a campaign can
    target the worst ones.
    """
    recent = timeseries.trailing_period(dated(aqi), READING_DATE, months)
    rows = recent.where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull())
    return rows.groupBy("area", F.dayofweek(READING_DATE).alias("day_of_week")).agg(
        F.avg("aqi_value").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")
    )


def purifier_season_calendar(aqi: DataFrame, margin: float = 0.1) -> DataFrame:
    """Per state and month of year, whether the month is a campaign month.

    A month is a campaign month when its pooled mean index is at least
    ``margin`` above the state's mean over all its readings.  The state mean
    comes from the same monthly rows (weighted by readings), so one
    aggregation pass feeds both.
    """
    profile = state_seasonal_profile(aqi)
    w = Window.partitionBy("state")
    state_mean = F.sum(F.col("avg_aqi") * F.col("readings")).over(w) / F.sum("readings").over(w)
    out = profile.withColumn("state_avg_aqi", state_mean)
    ratio = F.try_divide(F.col("avg_aqi"), F.col("state_avg_aqi"))
    return out.withColumn("ratio", ratio).withColumn(
        "campaign_month", F.coalesce(F.col("ratio") >= F.lit(1.0 + margin), F.lit(False))
    ).select("state", "month", "avg_aqi", "state_avg_aqi", "ratio", "campaign_month")
