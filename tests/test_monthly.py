"""Readings stored by month in loads."""

import datetime as dt
import os

import pytest

from airshed.sources import ingest, monthly
from tests import rows as R


def _readings(spark, *lines):
    at = dt.datetime(2025, 3, 1)
    return ingest.aqi_valid(R.aqi(spark, [
        {"date": d, "state": "S", "area": "A", "aqi_value": v, "received_at": at} for d, v in lines
    ]))


def _values(df):
    return sorted(r["aqi_value"] for r in df.collect())


def test_a_repeated_load_replaces_itself_and_leaves_other_months_alone(spark, scratch):
    monthly.write_load(_readings(spark, ("05-01-2025", 1.0), ("05-01-2025", 1.0), ("05-02-2025", 2.0)), scratch, "first")
    late = _readings(spark, ("28-02-2025", 3.0), ("01-03-2025", 4.0))
    for _ in range(2):
        assert monthly.write_load(late, scratch, "second") == 2
    months = {d for d, _, _ in os.walk(os.path.join(scratch, "second")) if "month=" in d}
    assert {m.split("month=")[1] for m in months} == {"2", "3"}
    assert _values(monthly.read_months(spark, scratch, ["first", "second"])) == [1.0, 1.0, 2.0, 3.0, 4.0]


def test_a_date_range_reads_only_its_months(spark, scratch):
    monthly.write_load(_readings(spark, ("31-12-2024", 0.0), ("05-01-2025", 1.0), ("05-02-2025", 2.0), ("06-02-2025", 3.0)), scratch, "a")
    some = monthly.read_months(spark, scratch, ["a"], "2025-01-01", "2025-02-05")
    assert _values(some) == [1.0, 2.0]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "202501" in plan


def test_an_unknown_load_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="absent"):
        monthly.read_months(spark, scratch, ["absent"])
