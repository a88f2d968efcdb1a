import datetime as dt

from pyspark.sql import functions as F

from airshed.functions.dates import day_type, parse_date, utc_date


def test_date_rule(spark):
    cases = [
        ("05-03-2025", dt.date(2025, 3, 5)),
        ("5-3-2025", dt.date(2025, 3, 5)),
        ("  5-3-2025 ", dt.date(2025, 3, 5)),
        ("\t2025-03-05\n", dt.date(2025, 3, 5)),
        ("2025-03-05", dt.date(2025, 3, 5)),
        ("29-02-2024", dt.date(2024, 2, 29)),
        ("29-02-2025", None),
        ("31-02-2025", None),
        ("2024-31-12", None),
        ("05/03/2025", None),
        ("12-05-23", None),
        ("05-03-2025 10:00", None),
        ("2O-11-2024", None),
        ("2025-3-5", None),
        ("NA", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [w for _, w in cases]


def test_typed_dates_pass_through(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),)], "d date")
    assert df.select(parse_date("d", df.schema["d"].dataType)).first()[0] == dt.date(2025, 1, 2)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        local = df.select(F.to_date("t")).first()[0]
        utc = df.select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == dt.date(2025, 1, 1)
    assert local == dt.date(2025, 1, 2)


def test_day_type(spark):
    days = [dt.date(2025, 1, d) for d in range(4, 11)]  # Saturday 4th .. Friday 10th
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(day_type("d")).collect()]
    assert got == ["Weekend", "Weekend"] + ["Weekday"] * 5
