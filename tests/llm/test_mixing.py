"""Copies follow the Poisson distribution and bring sources to their targets."""

import pytest
from pyspark.sql import functions as F

from airshed.llm.mixing import expected_copies, mix_sources, poisson_count, repetitions

SCHEMA = "doc_id long, text string, source string, copy string"


def test_counts_invert_the_distribution(spark):
    grid = spark.range(10_000).select(((F.col("id") + 0.5) / 10_000).alias("u"))
    for mean in (0.3, 2.5, 9.0):
        counts = {r["k"]: r["count"] / 10_000 for r in grid.groupBy(poisson_count(F.lit(mean), F.col("u")).alias("k")).count().collect()}
        for k in range(12):
            assert counts.get(k, 0) == pytest.approx(expected_copies(mean, k), abs=2e-4)


def test_large_means_keep_their_spread(spark):
    n = spark.range(20_000).select(repetitions(F.lit(40.0), F.col("id")).alias("n"))
    mean, variance = n.agg(F.avg("n"), F.var_samp("n")).first()
    assert mean == pytest.approx(40, rel=0.01) and variance == pytest.approx(40, rel=0.05)


def test_another_column_as_source(spark):
    rows = [(i, "x" * 10, "kept", i % 2) for i in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, host long"), source="host").collect()
    assert 300 < len(mixed) < 500 and all(r["source"] == "kept" and r["host"] == r["doc_id"] % 2 for r in mixed)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", "old") for i in range(20_000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), weights={"big": 1, "small": 1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["big"] == pytest.approx(10_000, rel=0.05) and sizes["small"] == pytest.approx(10_000, rel=0.05)
    assert mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last")).where("n <> last").count() == 0
    assert sorted(mixed.columns) == sorted(["doc_id", "text", "source", "copy"])


def test_null_sources_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, "text", None, "") for i in range(200)] + [(900, None, "a", ""), (901, "", "b", "")], SCHEMA)
    kept = mix_sources(rows)
    assert 100 < kept.count() < 300 and kept.where("source is not null").count() == 0
    assert mix_sources(rows.limit(0)).count() == 0
