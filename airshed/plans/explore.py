"""Fast approximate summaries and samples for exploring the bulletins.

These trade exactness for one cheap pass: sketches that merge map-side
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
percentiles) and a seeded Bernoulli sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators import ranking


def approx_distinct_areas_by_state(aqi: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL areas per state (relative error ``rsd``)."""
    return aqi.groupBy("state").agg(
        F.approx_count_distinct("area", rsd).cast("double").alias("distinct_areas_estimate")
    )


def approx_area_percentiles(
    aqi: DataFrame, percentiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 1000
) -> DataFrame:
    """Approximate percentiles of the index per area.

    Each returned value is one of the area's values and its rank error is
    at most 1/``accuracy`` of the area's count (0.1 % by default).
    """
    rows = aqi.where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull())
    q = F.percentile_approx("aqi_value", list(percentiles), accuracy)
    out = rows.groupBy("area").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "area", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(percentiles)]
    )


def approx_top_areas(aqi: DataFrame, k: int = 20) -> DataFrame:
    """The k areas with most bulletin lines.

    One pass: the per-area count is combined map-side, so the shuffle
    carries one partial count per area and partition, and the final top-k
    keeps only k rows per partition.  The counts are exact, which is within
    any stated error bound.
    """
    counts = aqi.where(F.col("area").isNotNull()).groupBy("area").agg(F.count(F.lit(1)).alias("approx_rows"))
    return ranking.top_k(counts, [F.desc("approx_rows"), F.asc("area")], k)


def aqi_stratified_sample(aqi: DataFrame, fraction: float = 0.01, seed: int = 20240401) -> DataFrame:
    """A seeded Bernoulli sample keeping each row with probability ``fraction``.

    Every state is sampled at the same rate, so the sample is stratified by
    state in expectation; rows are returned unchanged.  A row is drawn by a
    hash of the seed, its content and its number among equal rows, so a table
    and its copy give the same sample, whatever files hold them.  Only the
    hashes are shuffled to find equal rows.
    """

    def drawn(number: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row", number), 11) / F.lit(float(1 << 53)) < fraction

    rows = aqi.withColumn("_row", F.xxhash64(*aqi.columns))
    repeated = rows.groupBy("_row").agg(F.count("*").alias("_copies")).where("_copies > 1")
    once = rows.where(drawn(F.lit(1))).join(repeated, "_row", "left_anti")
    copies = rows.join(repeated, "_row").dropDuplicates(["_row"]).withColumn("_number", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return once.select(aqi.columns).unionByName(copies.where(drawn(F.col("_number"))).select(aqi.columns))
