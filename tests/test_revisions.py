"""Monthly figures as first known and as they end up; all lines are made up."""

import datetime as dt

from airshed.plans.revisions import figure_revisions
from tests import rows as R


def _line(date, at, value, area="A"):
    return {"date": date, "state": "S", "area": area, "aqi_value": value, "received_at": dt.datetime.fromisoformat(at + "+00:00")}


def test_a_correction_after_the_cut_off_changes_only_the_final_figure(spark):
    lines = [
        _line("10-01-2025", "2025-01-10T10:00", 90.0),
        _line("10-01-2025", "2025-01-11T10:00", 100.0),
        _line("10-01-2025", "2025-02-03T00:00", 200.0),
        _line("11-01-2025", "2025-02-02T23:59", 300.0),
        _line("11-01-2025", "2025-02-02T23:59", 200.0, area="B"),
        _line("11-01-2025", "2025-02-02T23:59", None, area="B"),
        _line("12-01-2025", "2025-01-12T10:00", 50.0),
        _line("12-01-2025", "2025-01-13T10:00", None),
        _line("05-02-2025", "2025-03-09T10:00", 70.0),
    ]
    rows = figure_revisions(R.aqi(spark, lines + lines[:2])).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        ("S", 2025, 1, 3, 200.0, 3, 700 / 3, (700 / 3 - 200) / 200 * 100),
        ("S", 2025, 2, 0, None, 1, 70.0, None),
    ]
