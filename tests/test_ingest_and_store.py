"""Typed ingest, quarantine, CSV files and stored tables."""

import os

from pyspark.sql import functions as F

from airshed.sources import ingest
from airshed.sources.store import latest_version, publish, read_published
from airshed.sources.tables import read_raw, table_path
from tests import rows as R


def test_valid_and_quarantine_partition_input(spark, sf001):
    aqi = read_raw(spark, table_path(sf001, "aqi"), "aqi")
    valid, quarantine = ingest.split(ingest.aqi_checked(aqi), ingest.AQI_COLUMNS)
    assert valid.count() + quarantine.count() == aqi.count()
    assert valid.where(F.col("date").isNull() | F.col("state").isNull() | F.col("area").isNull()).count() == 0
    reasons = {r[0] for r in quarantine.select(F.explode("reasons")).distinct().collect()}
    assert reasons <= {"bad_date", "missing_state", "missing_area"}


def test_blank_text_is_missing(spark):
    aqi = R.aqi(spark, [
        {"date": "01-01-2025", "state": "  ", "area": "A"},
        {"date": "01-01-2025", "state": "S", "area": None},
        {"date": "31-02-2025", "state": "S", "area": "A"},
        {"date": "01-01-2025", "state": " S", "area": "A "},
    ])
    checked = ingest.aqi_checked(aqi)
    got = [sorted(r["reasons"]) for r in checked.collect()]
    assert got == [["missing_state"], ["missing_area"], ["bad_date"], []]
    valid = ingest.aqi_valid(aqi).first()
    assert (valid["state"], valid["area"]) == (" S", "A ")


def test_vahan_and_population_rules(spark):
    vahan = R.vahan(spark, [
        {"year": 2025, "month": 13, "state": "S", "value": 1},
        {"year": 2025, "month": 1, "state": "S", "value": None},
        {"year": 2025, "month": 1, "state": "S", "value": -1},
        {"year": 2025, "month": 1, "state": "S", "value": 0},
    ])
    assert [sorted(r["reasons"]) for r in ingest.vahan_checked(vahan).collect()] == [
        ["bad_month"], ["missing_value"], ["negative_value"], []]
    pop = R.population(spark, [
        {"year": 2025, "state": "S", "gender": "Other", "value": 1.0},
        {"year": 2025, "state": "S", "gender": "Total", "value": None},
        {"year": 2025, "state": "S", "gender": "Male", "value": 2.0},
    ])
    assert ingest.population_valid(pop).count() == 1


def test_csv_binds_columns_by_name(spark, scratch):
    path = os.path.join(scratch, "vahan.csv")
    with open(path, "w") as fh:
        fh.write("value,extra,state,month,year,fuel,vehicle_class,rto\n")
        fh.write("12,zz,Kerala,3,2025,PETROL,MOTOR CAR,KL01\n")
        fh.write("oops,zz,Kerala,4,2025,PETROL,MOTOR CAR,KL01\n")
    df = read_raw(spark, path, "vahan", fmt="csv")
    assert df.columns == ["year", "month", "state", "rto", "vehicle_class", "fuel", "value"]
    assert [tuple(r) for r in df.collect()] == [
        (2025, 3, "Kerala", "KL01", "MOTOR CAR", "PETROL", 12),
        (2025, 4, "Kerala", "KL01", "MOTOR CAR", "PETROL", None),
    ]


def test_publish_replaces_without_duplicating(spark, scratch):
    first = spark.range(5).toDF("x")
    assert publish(first, scratch, "t") == 5
    v1 = latest_version(spark, scratch, "t")
    assert publish(spark.range(3).toDF("x"), scratch, "t") == 3
    assert latest_version(spark, scratch, "t") != v1
    assert read_published(spark, scratch, "t").count() == 3


def test_unpublished_table_reads_none(spark, scratch):
    assert read_published(spark, scratch, "missing") is None


def test_ingest_rerun_replaces_output(spark, sf0001, scratch):
    idsp = read_raw(spark, table_path(sf0001, "idsp"), "idsp")
    first = ingest.write_ingest(ingest.idsp_checked(idsp), ingest.IDSP_COLUMNS, scratch, "idsp")
    second = ingest.write_ingest(ingest.idsp_checked(idsp), ingest.IDSP_COLUMNS, scratch, "idsp")
    assert first == second
    assert first["rows"] + first["quarantined"] == idsp.count()
    assert read_published(spark, scratch, "idsp").count() == first["rows"]


def test_whole_numbers_with_decimals_load_as_integers(spark):
    from airshed.sources.tables import VAHAN_RAW, bind_by_name

    raw = spark.createDataFrame([("2025.0", "1", "12.0"), ("2025", "x", "12.5"), ("1e3", None, "")], "year string, month string, value string")
    rows = bind_by_name(raw, VAHAN_RAW).select("year", "month", "value").collect()
    assert [tuple(r) for r in rows] == [(2025, 1, 12), (2025, None, None), (1000, None, None)]


def test_a_stopped_write_stays_invisible(spark, scratch):
    publish(spark.range(3), scratch, "t")
    # A write that Spark has not marked as complete, made up for this test.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(scratch, "t", "9"))
    assert read_published(spark, scratch, "t").count() == 3


def _write_vahan_csv(path, rows, text):
    with open(path, "w", newline="") as fh:
        fh.write("state,vehicle_class,value\n")
        fh.writelines(f'"{text}","MOTOR ""CAR""",{i}\n' for i in range(rows))


def test_one_large_csv_file_is_read_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "vahan.csv")
    _write_vahan_csv(path, 20_000, "Kerala, south")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        df = read_raw(spark, path, "vahan", fmt="csv")
        tasks = df.select(F.spark_partition_id()).distinct().count()
        got = df.groupBy("state", "vehicle_class").agg(F.count("*"), F.sum("value")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks > 3
    assert [tuple(r) for r in got] == [("Kerala, south", 'MOTOR "CAR"', 20_000, sum(range(20_000)))]


def test_csv_values_may_span_lines(spark, scratch):
    path = os.path.join(scratch, "vahan.csv")
    _write_vahan_csv(path, 50, "Kerala\nsouth")
    df = read_raw(spark, path, "vahan", fmt="csv")
    assert [tuple(r) for r in df.groupBy("state").agg(F.sum("value")).collect()] == [("Kerala\nsouth", sum(range(50)))]
