"""Hand-worked and brute-force checks of the further reports; rows are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from airshed.plans import reports as RP
from tests import rows as R


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(5)
    data = []
    for area, n in (("A", 1), ("B", 2), ("C", 101), ("D", 997)):
        for _ in range(n):
            data.append({"area": area, "aqi_value": float(rng.choice([8, 50, 51, 120, 120, 300, 999]) + rng.randint(0, 3))})
    data.append({"area": "D", "aqi_value": None})
    data.append({"area": None, "aqi_value": 5.0})
    got = {r["area"]: r for r in RP.area_percentiles_exact(R.aqi(spark, data)).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    for area, row in got.items():
        vals = np.array([d["aqi_value"] for d in data if d["area"] == area and d["aqi_value"] is not None])
        assert row["n"] == len(vals)
        for p in (50, 90, 99):
            assert row[f"p{p}"] == pytest.approx(float(np.percentile(vals, p)))
        assert row["max_aqi"] == vals.max()


def test_gap_fill_interpolates_by_day_distance(spark):
    aqi = R.aqi(spark, [
        {"date": "01-01-2025", "area": "A", "aqi_value": 10.0},
        {"date": "01-01-2025", "area": "A", "aqi_value": 30.0},
        {"date": "05-01-2025", "area": "A", "aqi_value": 60.0},
        {"date": "06-01-2025", "area": "A", "aqi_value": 0.0},
        {"date": "09-01-2025", "area": "B", "aqi_value": 1.0},
    ])
    got = sorted(tuple(r) for r in RP.area_daily_gap_fill(aqi).collect())

    def d(day):
        return dt.date(2025, 1, day)

    assert got == [
        ("A", d(1), 20.0, False), ("A", d(2), 30.0, True), ("A", d(3), 40.0, True),
        ("A", d(4), 50.0, True), ("A", d(5), 60.0, False), ("A", d(6), 0.0, False),
        ("B", d(9), 1.0, False),
    ]


def test_streaks_and_episodes(spark):
    vals = {1: 250, 2: 210, 3: 150, 4: 300, 5: 301, 7: 400, 8: 205}
    aqi = R.aqi(spark, [{"date": f"{k:02d}-01-2025", "area": "A", "aqi_value": float(v)} for k, v in vals.items()])
    episodes = sorted((r["episode_start"].day, r["days"], r["peak_aqi"]) for r in RP.pollution_episodes(aqi).collect())
    assert episodes == [(1, 2, 250.0), (4, 2, 301.0), (7, 2, 400.0)]
    streak = RP.area_unhealthy_streaks(aqi).first()
    assert (streak["longest_streak_days"], streak["streak_start"].day, streak["bad_days"]) == (2, 1, 6)


def test_coverage_gaps(spark):
    aqi = R.aqi(spark, [{"date": f"{k:02d}-01-2025", "area": "A", "aqi_value": 1.0} for k in (1, 2, 6, 6, 10)])
    r = RP.area_coverage_gaps(aqi).first()
    assert (r["days_reported"], r["span_days"], r["missing_days"], r["longest_gap_days"]) == (4, 10, 6, 3)


def test_yearly_change_needs_the_year_before(spark):
    aqi = R.aqi(spark, [
        {"date": "01-01-2023", "area": "A", "aqi_value": 100.0},
        {"date": "01-01-2024", "area": "A", "aqi_value": 150.0},
        {"date": "01-01-2026", "area": "A", "aqi_value": 90.0},
    ])
    got = {r["year"]: (r["prev_avg_aqi"], r["change_pct"]) for r in RP.area_yearly_change(aqi).collect()}
    assert got == {2023: (None, None), 2024: (100.0, 50.0), 2026: (None, None)}


def test_component_counts_split_labels(spark):
    aqi = R.aqi(spark, [
        {"date": "01-01-2023", "state": "S", "prominent_pollutants": "PM2.5, pm10"},
        {"date": "01-01-2023", "state": "S", "prominent_pollutants": "PM10,PM10"},
        {"date": "01-01-2023", "state": "S", "prominent_pollutants": " , "},
        {"date": "01-01-2021", "state": "S", "prominent_pollutants": "O3"},
    ])
    got = {r["pollutant"]: (r["mentions"], r["share"]) for r in RP.pollutant_component_counts(aqi).collect()}
    assert got == {"PM2.5": (1, 0.5), "PM10": (2, 1.0)}


def test_rollup_levels(spark):
    vahan = R.vahan(spark, [
        {"year": 2025, "month": 1, "state": "S", "fuel": "PETROL", "value": 2},
        {"year": 2025, "month": 1, "state": "S", "fuel": "DIESEL", "value": None},
        {"year": 2025, "month": 1, "state": "T", "fuel": "PETROL", "value": 5},
    ])
    got = {(r["level"], r["state"], r["fuel"]): r["registrations"] for r in RP.vehicle_registration_rollup(vahan).collect()}
    assert got[("total", None, None)] == 7
    assert got[("state", "S", None)] == 2
    assert got[("state_class_fuel", "S", "DIESEL")] is None
    assert got[("state_class", "T", None)] == 5


def test_disease_names_merge_to_most_frequent_spelling(spark):
    idsp = R.idsp(spark, [
        {"state": "S", "disease_illness_name": "Measles", "cases": 1, "outbreak_starting_date": "01-01-2025"},
        {"state": "S", "disease_illness_name": "measles ", "cases": 2, "outbreak_starting_date": "01-01-2025"},
        {"state": "S", "disease_illness_name": "Measles", "cases": None, "outbreak_starting_date": "01-02-2025"},
        {"state": "S", "disease_illness_name": "Dengue", "cases": 9, "outbreak_starting_date": "bad"},
    ])
    ranks = [(r["disease"], r["cases"], r["reports"], r["rank"]) for r in RP.disease_frequency_ranks(idsp).orderBy("rank").collect()]
    assert ranks == [("Dengue", 9, 1, 1), ("Measles", 3, 3, 2)]
    season = sorted(tuple(r) for r in RP.disease_seasonality(idsp).collect())
    assert season == [("Measles", 1, 3, 2), ("Measles", 2, 0, 1)]


def test_quality_report_counts(spark):
    aqi = R.aqi(spark, [
        {"date": None, "state": "S", "area": "A", "aqi_value": 600.0, "air_quality_status": "Severe"},
        {"date": "31-02-2025", "state": " ", "area": "A", "aqi_value": 120.0, "air_quality_status": "POOR"},
        {"date": "01-01-2025", "state": "S", "area": "A", "aqi_value": 350.0, "air_quality_status": "very poor ",
         "received_at": dt.datetime(2025, 1, 4, 0, 0)},
        {"date": "01-01-2025", "state": "S", "area": "A", "aqi_value": 350.0, "air_quality_status": "very poor ",
         "received_at": dt.datetime(2025, 1, 4, 0, 0)},
    ])
    got = dict(tuple(r) for r in RP.aqi_quality_report(aqi).collect())
    assert got == {
        "null_date": 1, "bad_date": 1, "null_state": 1, "null_area": 0, "null_value": 0, "out_of_scale": 1,
        "status_variant": 3, "status_mismatch": 1, "exact_repeat": 1, "late": 2,
    }
