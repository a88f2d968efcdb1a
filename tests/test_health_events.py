"""Outbreaks around bad-air episodes and weekly surges; all rows are made up."""

import datetime as dt

from airshed.plans import health_events as H
from tests import rows as R


def _cases(day, cases, **more):
    return {"state": "S", "outbreak_starting_date": day, "disease_illness_name": "Measles", "cases": cases} | more


def test_cases_around_episodes(spark):
    days = {"01-01-2025": 250, "02-01-2025": 201, "03-01-2025": 100, "04-01-2025": 300, "20-03-2025": 201}
    aqi = R.aqi(spark, [{"date": d, "state": "S", "aqi_value": float(v)} for d, v in days.items()] + [{"date": "01-01-2025", "aqi_value": 900.0}])
    reports = [_cases("18-12-2024", 1), _cases("31-12-2024", 2), _cases("31-12-2024", 2), _cases("01-01-2025", 10), _cases("14-01-2025", 20)]
    reports += [_cases("17-12-2024", 100), _cases("18-01-2025", 100), _cases("02-01-2025", None), _cases("02-01-2025", 100, state="T")]
    reports += [_cases("02-01-2025", 100, disease_illness_name="Dengue"), _cases("02/01/2025", 100)]
    found = H.episode_health_followup(aqi, R.idsp(spark, reports))
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    day = dt.date
    assert sorted(map(tuple, found.collect())) == [
        ("S", day(2025, 1, 1), day(2025, 1, 2), 2, 225.5, 5, 30),
        ("S", day(2025, 1, 4), day(2025, 1, 4), 1, 300.0, 14, 20),
        ("S", day(2025, 3, 20), day(2025, 3, 20), 1, 201.0, 0, 0),
    ]


def _reports(year, week, number, **more):
    return [{"state": " Goa", "disease_illness_name": "DENGUE", "year": year, "week": week, "outbreak_id": f"{year}/{week}/{i}"} | more for i in range(number)]


def test_surges_across_a_year_of_53_weeks(spark):
    rows = _reports(2020, 44, 1, state="Other") + _reports(2020, 48, 2) + _reports(2020, 53, 6) + _reports(2021, 1, 3)
    rows += _reports(2021, 3, 3) + _reports(2021, 4, 9) + _reports(2021, 9, 3)
    # Follow-ups a week later, and reports without a state.
    rows += [r | {"week": 5} for r in _reports(2021, 4, 9)] + _reports(2021, 4, 2, state=None)
    found = H.outbreak_weekly_surges(R.idsp(spark, rows)).where("state = 'goa'").orderBy("year", "week")
    assert [tuple(r)[1:] for r in found.collect()] == [
        ("dengue", 2020, 48, 2, None, None),
        ("dengue", 2020, 53, 6, 2 / 8, True),
        ("dengue", 2021, 1, 3, 8 / 8, True),
        ("dengue", 2021, 3, 3, 11 / 8, True),
        ("dengue", 2021, 4, 9, 12 / 8, True),
        ("dengue", 2021, 9, 3, 15 / 8, False),
    ]
