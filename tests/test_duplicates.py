"""Exact distinct-row counts from fingerprints; rows are made up for the test."""

from airshed.operators.duplicates import row_counts


def test_counts_are_exact_with_nulls_and_colliding_shapes(spark):
    rows = [
        (None, "x"), ("x", None),      # chained hashes skip NULLs, so these two collide
        ("x", None), ("x", None),      # an exact repeat group of three
        (None, None), (None, None),
        ("a", "b"),
    ]
    df = spark.createDataFrame(rows, "p string, q string")
    got = row_counts(df).first()
    assert (got["total_rows"], got["distinct_rows"]) == (7, 4)
    assert got["distinct_rows"] == df.distinct().count()


def test_empty_table(spark):
    df = spark.createDataFrame([], "p string")
    got = row_counts(df).first()
    assert (got["total_rows"], got["distinct_rows"]) == (0, 0)
