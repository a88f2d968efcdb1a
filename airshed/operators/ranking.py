"""Counting, ranking and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency_ranks(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Row count per (keys, label) with ranks from both ends.

    ``rank_desc`` numbers labels 1, 2, ... by count descending and
    ``rank_asc`` by count ascending; both break ties by label ascending with
    NULL first, so the ranks are distinct.  The window runs over the
    aggregated rows, one partition per key group.
    """
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("row_count"))
    by_key = Window.partitionBy(*keys)
    return counts.withColumn(
        "rank_desc",
        F.row_number().over(by_key.orderBy(F.desc("row_count"), F.asc_nulls_first(label))),
    ).withColumn(
        "rank_asc",
        F.row_number().over(by_key.orderBy(F.asc("row_count"), F.asc_nulls_first(label))),
    )


def ordered_list(label: str, rank: str, k: int, sep: str = ",") -> Column:
    """Labels ranked 1..k joined in rank order; NULL labels add no text."""
    return F.expr(
        f"listagg(CASE WHEN {rank} <= {int(k)} THEN `{label}` END, '{sep}') "
        f"WITHIN GROUP (ORDER BY {rank})"
    )


def top_by_coverage(df: DataFrame, key: str, member: str, k: int, count_name: str = "distinct_members") -> DataFrame:
    """The k key groups with most distinct non-NULL members.

    Ordered by the distinct count descending, then key ascending with NULL
    first.  Spark plans the distinct count as a two-level aggregation, so a
    key holding a large share of rows is combined map-side.
    """
    coverage = df.groupBy(key).agg(F.count_distinct(member).alias(count_name))
    return coverage.orderBy(F.desc(count_name), F.asc_nulls_first(key)).limit(k)


def peak_per_group(df: DataFrame, keys: Sequence[str], score: str, tiebreak: str) -> DataFrame:
    """Each group's row with the highest score; ties to the smallest tiebreak."""
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(score), F.asc_nulls_first(tiebreak))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (distinct ranks)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order``; planned as a single top-k, not a sort."""
    return df.orderBy(*order).limit(k)
