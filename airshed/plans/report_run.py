"""Resumable run of the ten market-fit analyses.

Each analysis result is written to its own output, which counts as done only
once Spark has marked it as complete (see ``airshed.sources.store``).  A run
stopped part-way leaves no output that looks complete; started again, it
skips the complete outputs and writes the missing ones whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.store import publish, read_published

ANALYSES = (
    "area_ranking_bottom",
    "area_ranking_top",
    "pollutant_extremes",
    "weekend_effect",
    "worst_months",
    "status_breakdown",
    "severity_map",
    "health_correlation",
    "vehicle_growth_correlation",
    "market_size",
)


def run_reports(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]],
    names: tuple[str, ...] = ANALYSES,
) -> DataFrame:
    """Write every named analysis once; return (analysis, rows) per output."""
    written = []
    for name in names:
        done = read_published(spark, out_root, name)
        rows = publish(jobs[name](spark, tables_dir), out_root, name) if done is None else done.count()
        written.append((name, rows))
    return spark.createDataFrame(written, "analysis string, rows bigint")
