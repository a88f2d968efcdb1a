"""Launch order and filters on small tables."""

import pytest

from airshed.plans import product, trends
from tests import rows as R


def test_launch_plan_orders_states_and_joins_their_months(spark):
    demand = spark.createDataFrame([("A", 0.5), ("B", 0.5000001), ("C", None), ("D", 0.9)], "state string, demand_score double")
    lines = [(1, 300.0), (5, 100.0), (11, 280.0), (12, 290.0)]
    aqi = R.aqi(spark, [{"date": f"01-{m:02d}-2025", "state": "D", "area": "X", "aqi_value": v} for m, v in lines])
    plan = product.state_launch_plan(demand, aqi)
    assert sorted((r["launch_rank"], r["state"], r["demand_score"], r["campaign_months"]) for r in plan.collect()) == [
        (1, "D", 0.9, "1,11,12"), (2, "A", 0.5, None), (3, "B", 0.5, None), (4, "C", None, None)]


def test_a_reading_is_covered_once_all_its_pollutants_are(spark):
    labels = ["PM10", "pm10 ", "PM2.5,PM10", "PM10, PM2.5,PM10", "O3", ",", None]
    aqi = R.aqi(spark, [{"state": "S", "area": "X", "aqi_value": 200.0, "prominent_pollutants": p} for p in labels])
    plan = sorted((r["step"], r["pollutant"], r["named_rows"], r["coverage"]) for r in product.filter_coverage_plan(aqi).collect())
    assert plan == [(1, "PM10", 4, 0.4), (2, "PM2.5", 2, 0.8), (3, "O3", 1, 1.0)]


def test_a_season_is_no_trend_and_one_outlier_hardly_matters(spark):
    lines = []
    for year in range(2020, 2026):
        for month in range(1, 13):
            season = 100.0 + 10 * month
            rising = 5000.0 if (year, month) == (2021, 3) else season + 2 * (year - 2020)
            lines += [(year, month, "steady", season), (year, month, "rising", rising)]
    aqi = R.aqi(spark, [{"date": f"01-{m:02d}-{y}", "state": "S", "area": a, "aqi_value": v} for y, m, a, v in lines])
    got = {r["area"]: r for r in trends.area_trend_test(aqi).collect()}
    assert (got["steady"]["slope"], got["steady"]["z"], got["steady"]["trend"]) == (0.0, 0.0, "No clear trend")
    assert got["rising"]["slope"] == pytest.approx(2.0) and got["rising"]["trend"] == "Worsening"
    assert got["rising"]["pairs"] == 12 * 15
