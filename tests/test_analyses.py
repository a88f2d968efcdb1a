"""Hand-worked cases for the ten analyses; rows are made up for the tests."""

import datetime as dt

import pytest

from airshed.operators.timeseries import annual_total
from airshed.plans import analyses as A
from tests import rows as R


def test_area_ranking_counts_ties_and_range(spark):
    aqi = R.aqi(spark, [
        {"date": "01-12-2024", "area": "B", "aqi_value": 10.0},
        {"date": "31-05-2026", "area": "B", "aqi_value": 20.0},
        {"date": "30-11-2024", "area": "B", "aqi_value": 99.0},   # before the range
        {"date": "01-01-2025", "area": "A", "aqi_value": 41.0},
        {"date": "02-01-2025", "area": "A", "aqi_value": None},   # NULL value dropped
        {"date": "01-01-2025", "area": None, "aqi_value": 1.025},
        {"date": "01-01-2025", "area": "C", "aqi_value": 7.0},
        {"date": "01-01-2025", "area": "C", "aqi_value": 7.0},
        {"date": "01-01-2025", "area": "C", "aqi_value": 7.0},
    ])
    bottom = [tuple(r) for r in A.area_ranking(aqi, k=3).collect()]
    assert bottom == [(None, 1.03, 1), ("A", 41.0, 1), ("B", 15.0, 2)]
    top = [tuple(r) for r in A.area_ranking(aqi, k=2, ascending=False).collect()]
    assert top == [("C", 7.0, 3), ("B", 15.0, 2)]
    by_mean = [r["area"] for r in A.area_ranking(aqi, k=4, by="mean", ascending=False).collect()]
    assert by_mean == ["A", "B", "C", None]


def test_pollutant_extremes_null_label_and_overlap(spark):
    base = {"date": "01-01-2023", "state": "Kerala"}
    aqi = R.aqi(spark, [
        {**base, "prominent_pollutants": "PM10"},
        {**base, "prominent_pollutants": "PM10"},
        {**base, "prominent_pollutants": None},
        {**base, "prominent_pollutants": None},
        {**base, "prominent_pollutants": "PM2.5"},
        {**base, "prominent_pollutants": "PM10", "date": "01-01-2021"},  # before 2022
        {"date": "01-01-2023", "state": "Goa", "prominent_pollutants": "O3"},  # not listed
        {"date": "01-01-2023", "state": "Telangana", "prominent_pollutants": None},
    ])
    got = {r["state"]: (r[1], r[2]) for r in A.pollutant_extremes(aqi).collect()}
    # Kerala: PM10 2, NULL 2 (NULL wins the tie), PM2.5 1.
    assert got["Kerala"] == ("PM10", "PM2.5")
    assert got["Telangana"] == (None, None)
    assert "Goa" not in got


def test_weekend_effect_window_and_missing_side(spark):
    aqi = R.aqi(spark, [
        {"date": "31-03-2026", "area": "Pune", "aqi_value": 100.0},    # Tuesday, latest date
        {"date": "28-03-2026", "area": "Pune", "aqi_value": 80.0},     # Saturday
        {"date": "31-03-2025", "area": "Pune", "aqi_value": 300.0},    # exactly 12 months back
        {"date": "30-03-2025", "area": "Pune", "aqi_value": 999.0},    # outside the window
        {"date": "31-03-2026", "area": "Delhi", "aqi_value": 50.0},
        {"date": "31-03-2026", "area": "Nowhere", "aqi_value": None},  # NULL value still sets the latest date
    ])
    got = {r["area"]: tuple(r)[1:] for r in A.weekend_effect(aqi).collect()}
    assert got["Pune"] == (200.0, 80.0, 60.0)
    assert got["Delhi"] == (50.0, None, None)


def test_worst_months_ties_go_to_smaller_month(spark):
    rows = []
    for state, areas in (("S1", 3), ("S2", 2), ("S3", 1)):
        for a in range(areas):
            rows.append({"date": "01-01-2024", "state": state, "area": f"{state}{a}", "aqi_value": 100.0})
            rows.append({"date": "01-02-2024", "state": state, "area": f"{state}{a}", "aqi_value": 100.0})
    rows.append({"date": "01-03-2024", "state": "S2", "area": "S20", "aqi_value": 500.0})
    got = sorted(tuple(r) for r in A.worst_months(R.aqi(spark, rows), n_states=2).collect())
    assert got == [(1, 1), (3, 1)]


def test_status_breakdown_keeps_variants(spark):
    base = {"date": "01-04-2025", "area": "Bengaluru"}
    aqi = R.aqi(spark, [
        {**base, "air_quality_status": "Poor"},
        {**base, "air_quality_status": "POOR"},
        {**base, "air_quality_status": "Poor", "aqi_value": None},
        {**base, "air_quality_status": None},
    ])
    got = dict(tuple(r) for r in A.status_breakdown(aqi).collect())
    assert got == {"Poor": 2, "POOR": 1}


def test_severity_map_slope_and_guard(spark):
    rows = [{"date": f"{d:02d}-01-2025", "area": "A", "aqi_value": 100.0 + 2 * d} for d in range(1, 11)]
    rows.append({"date": "bad", "area": "A", "aqi_value": 200.0})
    rows += [{"date": "01-01-2025", "area": "B", "aqi_value": 500.0}] * 9
    got = [tuple(r) for r in A.severity_map(R.aqi(spark, rows)).collect()]
    assert len(got) == 1
    area, avg, slope, label, unhealthy = got[0]
    assert area == "A" and label == "Persistent" and unhealthy == 1
    assert slope == pytest.approx(2.0)
    assert avg == pytest.approx((sum(100 + 2 * d for d in range(1, 11)) + 200) / 11)


def test_mixed_correlation_exceeds_one(spark):
    aqi = R.aqi(spark, [
        {"date": f"01-0{m}-2025", "state": "S", "aqi_value": float(10 * m)} for m in (1, 2, 3)
    ])
    idsp = R.idsp(spark, [
        {"outbreak_starting_date": f"05-0{m}-2025", "state": "S", "disease_illness_name": "Measles", "cases": m}
        for m in (1, 2, 3)
    ])
    got = dict(tuple(r) for r in A.health_correlation(aqi, idsp).collect())
    assert got["S"] == pytest.approx(1.5)
    assert got["Overall"] == pytest.approx(1.5)
    pearson = dict(tuple(r) for r in A.health_correlation(aqi, idsp, method="pearson").collect())
    assert pearson["S"] == pytest.approx(1.0)


def test_overall_row_is_null_when_nothing_qualifies(spark):
    aqi = R.aqi(spark, [{"date": "01-01-2025", "state": "S", "aqi_value": 10.0}])
    idsp = R.idsp(spark, [{"outbreak_starting_date": "01-01-2025", "state": "S", "disease_illness_name": "Measles", "cases": 1}])
    assert [tuple(r) for r in A.health_correlation(aqi, idsp).collect()] == [("Overall", None)]


def test_vehicle_growth_constant_series_gives_no_row(spark):
    aqi = R.aqi(spark, [{"date": f"01-0{m}-2025", "state": "S", "aqi_value": 50.0} for m in (1, 2, 3)])
    vahan = R.vahan(spark, [{"year": 2025, "month": m, "state": "S", "value": 10} for m in (1, 2, 3)])
    assert A.vehicle_growth_correlation(aqi, vahan).count() == 0


def test_vehicle_growth_uses_previous_available_month(spark):
    aqi = R.aqi(spark, [
        {"date": "01-01-2025", "state": "S", "aqi_value": 250.0},
        {"date": "01-03-2025", "state": "S", "aqi_value": 250.0},
        {"date": "02-03-2025", "state": "S", "aqi_value": 250.0},
        {"date": "01-05-2025", "state": "S", "aqi_value": 10.0},
    ])
    vahan = R.vahan(spark, [
        {"year": 2025, "month": 1, "state": "S", "value": 10},
        {"year": 2025, "month": 3, "state": "S", "value": 20},
        {"year": 2025, "month": 5, "state": "S", "value": 10},
    ])
    merged = {r["month"]: (r["spikes"], r["growth"]) for r in A.spikes_and_growth(aqi, vahan).collect()}
    assert merged == {1: (1, 0.0), 3: (2, 1.0), 5: (0, -0.5)}


def test_market_size_rules(spark):
    aqi = R.aqi(spark, [
        {"date": "01-01-2025", "state": "S1", "aqi_value": 151.0},
        {"date": "01-01-2025", "state": "S1", "aqi_value": 300.0},   # same date counted once
        {"date": "02-01-2025", "state": "S1", "aqi_value": 150.0},   # not above 150
        {"date": "03-01-2024", "state": "S1", "aqi_value": 400.0},   # other year
    ])
    vahan = R.vahan(spark, [
        {"year": 2025, "month": 1, "state": "S1", "value": 450},
        {"year": 2025, "month": 2, "state": "S2", "value": 9},
        {"year": 2025, "month": 2, "state": "S3", "value": 9},
    ])
    pop = R.population(spark, [
        {"year": 2025, "state": "S1", "gender": "Total", "value": 1.0},
        {"year": 2025, "state": "S1", "gender": "Total", "value": 0.5},   # second snapshot, summed
        {"year": 2025, "state": "S1", "gender": "Male", "value": 99.0},
        {"year": 2025, "state": "S2", "gender": "Total", "value": None},
    ])
    got = [tuple(r) for r in A.market_size(aqi, vahan, pop).collect()]
    assert got[0] == ("S1", 450, 1500.0, 0.3, 1500.0 / 1e6, 1500.0 / 4.5, 1.35)
    assert got[1][0] == "S2" and got[1][4] is None
    assert len(got) == 2


def test_overall_scope_is_separate_from_a_group_with_the_same_name(spark):
    from airshed.operators import stats

    moments = spark.createDataFrame(
        [("Overall", 2.0, 1.0, 4.0), ("B", 1.0, 1.0, 1.0), (None, 3.0, 2.0, 3.0)],
        "state string, cov double, sx double, sy double",
    )
    got = sorted(
        (tuple(r) for r in stats.correlation_with_overall(moments, "state").collect()),
        key=lambda r: (r[0] is None, r[0], r[1]),
    )
    assert got == [("B", 1.0), ("Overall", 0.5), ("Overall", pytest.approx(6 / 11)), (None, 0.5)]
    empty = moments.where("false")
    assert [tuple(r) for r in stats.correlation_with_overall(empty, "state").collect()] == [("Overall", None)]


def test_annual_total_by_year_condition_and_scale(spark):
    rows = R.population(spark, [
        {"year": 2024, "state": "S", "gender": "Total", "value": 5.0},
        {"year": 2025, "state": "S", "gender": "Total", "value": 1.5},
        {"year": 2025, "state": "S", "gender": "Total", "value": None},
        {"year": 2025, "state": "S", "gender": "Male", "value": 7.0},
        {"year": 2025, "state": "T", "gender": "Total", "value": None},
    ])
    total = annual_total(rows, ["state"], "value", "people", 2025, rows["gender"] == "Total", 1000.0)
    assert {r["state"]: r["people"] for r in total.collect()} == {"S": 1500.0, "T": None}
    every_year = annual_total(rows, ["state", "year"], "value", "total")
    assert {(r["state"], r["year"]): r["total"] for r in every_year.collect()} == {("S", 2024): 5.0, ("S", 2025): 8.5, ("T", 2025): None}
