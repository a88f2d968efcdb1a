"""Physical plans stay on the JVM, avoid cartesian products and scan once."""

import pytest

from airshed.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    "area_ranking_top", "pollutant_extremes", "weekend_effect", "worst_months", "status_breakdown",
    "severity_map", "health_correlation", "vehicle_growth_correlation", "market_size",
    "area_percentiles_exact", "area_rolling_mean_30d", "area_daily_gap_fill", "state_month_panel",
    "aqi_quality_report", "area_unhealthy_streaks", "duplicate_row_report",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in PYTHON_NODES + ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_severity_map_scans_once(spark, sf0001):
    plan = _plan(jobs.severity_map(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.status_breakdown(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan and "note" not in scan
    assert "EqualTo(area,Bengaluru)" in plan


def test_health_correlation_scans_each_table_once(spark, sf0001):
    plan = _plan(jobs.health_correlation(spark, sf0001))
    assert plan.count("FileScan parquet") == 2


def test_date_filters_reach_the_scan_of_the_typed_table(spark, sf0001, scratch):
    from airshed.plans import analyses
    from airshed.sources import ingest
    from airshed.sources.store import read_published
    from airshed.sources.tables import read_raw, table_path

    raw = read_raw(spark, table_path(sf0001, "aqi"), "aqi")
    ingest.write_ingest(ingest.aqi_checked(raw), ingest.AQI_COLUMNS, scratch, "aqi")
    typed = read_published(spark, scratch, "aqi")
    plan = _plan(analyses.status_breakdown(typed))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(date,2025-03-01)" in scan
    assert "LessThanOrEqual(date,2025" in scan  # the plan string cuts long filter lists short


@pytest.mark.parametrize("name", ["area_spike_anomalies", "area_day_offsets"])
def test_rows_meet_their_groups_in_a_join_that_can_be_split(spark, sf0001, name):
    # The side with one row per area is a shuffle output of its own, whose size Spark knows.
    assert "REBALANCE_PARTITIONS" in _plan(getattr(jobs, name)(spark, sf0001))
