"""What to build, where to sell it first and when: filters, areas and launch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.categories import pollutants_in
from airshed.operators import ranking, timeseries
from airshed.plans import reports
from airshed.plans.analyses import READING_DATE, dated

UNHEALTHY_FROM = 151


def filter_coverage_plan(aqi: DataFrame, at_least: float = UNHEALTHY_FROM) -> DataFrame:
    """Share of each state's unhealthy readings that a purifier handles with every further filter.

    Filters are added by the number of readings naming their pollutant.  A reading is handled once all its
    pollutants are.  Readings are first counted per set of pollutants, so a state with many rows stays small.
    """
    rows = aqi.where((F.col("aqi_value") >= at_least) & F.col("state").isNotNull())
    named = rows.select("state", F.array_sort(pollutants_in("prominent_pollutants")).alias("names")).where(F.size("names") > 0)
    sets = named.groupBy("state", "names").agg(F.count("*").alias("rows"))
    each = sets.select("state", "names", "rows", F.explode("names").alias("pollutant"))
    order = Window.partitionBy("state").orderBy(F.desc("named_rows"), "pollutant")
    steps = each.groupBy("state", "pollutant").agg(F.sum("rows").alias("named_rows")).withColumn("step", F.row_number().over(order))
    last = each.join(steps, ["state", "pollutant"]).groupBy("state", "names").agg(F.max("step").alias("step"), F.first("rows").alias("rows"))
    handled = last.groupBy("state", "step").agg(F.sum("rows").alias("rows"))
    state = Window.partitionBy("state")
    share = F.sum("rows").over(state.orderBy("step")) / F.sum("rows").over(state)
    plan = steps.join(handled, ["state", "step"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return plan.select("state", "step", "pollutant", "named_rows", share.alias("coverage"))


def area_product_brief(aqi: DataFrame, min_readings: int = 10, at_least: float = UNHEALTHY_FROM, filters: int = 2) -> DataFrame:
    """Per area: mean index and trend, share of unhealthy readings, peak month and the pollutants to filter first."""
    valued = dated(aqi).where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull())
    bad = F.col("aqi_value") >= at_least
    share = valued.groupBy("area").agg((F.count_if(bad) / F.count("*")).alias("unhealthy_share"))
    profile = timeseries.seasonal_profile(valued.where(F.col(READING_DATE).isNotNull()), ["area"], READING_DATE, "aqi_value")
    peak = ranking.peak_per_group(profile, ["area"], "avg_value", "month").select("area", F.col("month").alias("peak_month"))
    labels = valued.where(bad).groupBy("area", "prominent_pollutants").agg(F.count("*").alias("rows"))
    named = labels.select("area", "rows", F.explode(pollutants_in("prominent_pollutants")).alias("pollutant"))
    counts = named.groupBy("area", "pollutant").agg(F.sum("rows").alias("rows"))
    first = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("rank"), "pollutant"))), 1, filters)
    top = counts.groupBy("area").agg(F.array_join(first["pollutant"], ",").alias("filter_pollutants"))
    trend = reports.area_trend_slopes(aqi, min_readings).where(F.col("area").isNotNull()).select("area", "avg_aqi", "slope")
    return trend.join(share, "area").join(peak, "area", "left").join(top, "area", "left")


def state_launch_plan(demand: DataFrame, aqi: DataFrame) -> DataFrame:
    """States in order of their demand score, each with its campaign months.

    ``demand`` is the result of the state demand score.
    """
    months = reports.purifier_season_calendar(aqi).where("campaign_month").groupBy("state").agg(
        F.array_join(F.array_sort(F.collect_list("month")), ",").alias("campaign_months")
    )
    scored = demand.select("state", F.round("demand_score", 6).alias("demand_score"))
    # One row per state: the ranking window needs no partitions.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("demand_score"), "state"))
    return scored.withColumn("launch_rank", rank).join(months, "state", "left").select(
        "state", "launch_rank", "demand_score", "campaign_months"
    )
