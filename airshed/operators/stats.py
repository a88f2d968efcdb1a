"""Trend and correlation operators built on Spark's statistical aggregates.

Two correlation methods are offered:

``mixed``
    Sample covariance over population standard deviations: with n rows,
    cov = sum over complete pairs of (x - mean_x)(y - mean_y) / (n - 1), where
    each mean is over that column's non-NULL values, and sx, sy are
    population deviations of each column's non-NULL values.  Equal to
    Pearson's r times n / (n - 1) when nothing is NULL, so it can exceed 1.
``pearson``
    Incomplete pairs are dropped, then sample covariance over sample
    deviations: the textbook coefficient, always in [-1, 1].

A group qualifies when n >= ``min_n`` and both deviations are positive.
Division always goes through ``try_divide`` so degenerate groups give NULL
instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METHODS = ("mixed", "pearson")


def trend_slope(value: str, date: str):
    """Least-squares slope of ``value`` on ``date`` in units per day.

    NULL when the dated rows span fewer than two distinct dates.  The slope
    does not depend on the date origin.
    """
    return F.regr_slope(F.col(value), F.unix_date(F.col(date)).cast("double"))


def grouped_moments(df: DataFrame, keys: Sequence[str], x: str, y: str, method: str = "mixed") -> DataFrame:
    """Per group: ``n``, ``cov``, ``sx`` and ``sy`` for the chosen method."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    if method == "pearson":
        rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_samp(x, y).alias("cov"),
            F.stddev_samp(x).alias("sx"),
            F.stddev_samp(y).alias("sy"),
        )
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xb = F.when(both, F.col(x).cast("double"))
    yb = F.when(both, F.col(y).cast("double"))
    moments = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(xb).alias("_p"),
        F.sum(xb * yb).alias("_sxy"),
        F.sum(xb).alias("_sx"),
        F.sum(yb).alias("_sy"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y).cast("double")).alias("_my"),
        F.stddev_pop(F.col(x).cast("double")).alias("sx"),
        F.stddev_pop(F.col(y).cast("double")).alias("sy"),
    )
    cross = (
        F.col("_sxy")
        - F.col("_mx") * F.col("_sy")
        - F.col("_my") * F.col("_sx")
        + F.col("_p") * F.col("_mx") * F.col("_my")
    )
    return moments.withColumn("cov", F.try_divide(cross, (F.col("n") - 1).cast("double"))).drop(
        "_p", "_sxy", "_sx", "_sy", "_mx", "_my"
    )


def qualifying(moments: DataFrame, min_n: int = 2) -> DataFrame:
    """Groups with enough rows and variation in both series."""
    return moments.where((F.col("n") >= min_n) & (F.col("sx") > 0) & (F.col("sy") > 0))


def grouped_correlation(moments: DataFrame) -> DataFrame:
    """Adds ``correlation`` = cov / (sx * sy) to each group's moments."""
    return moments.withColumn("correlation", F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))


def overall_correlation(moments: DataFrame) -> DataFrame:
    """One row: sum of covariances over sum of deviation products (NULL if none)."""
    return moments.agg(
        F.try_divide(F.sum("cov"), F.sum(F.col("sx") * F.col("sy"))).alias("correlation")
    )


def correlation_with_overall(moments: DataFrame, key: str, label: str = "Overall") -> DataFrame:
    """``(scope, correlation)``: one row per group plus one ``label`` row.

    Same values as ``grouped_correlation`` per group and
    ``overall_correlation`` for the ``label`` row, from one aggregation over
    the group moments: each group's row counts once for its own scope and
    once for the overall scope (a group alone gives cov / (sx * sy)).  A
    placeholder row keeps the overall row present, NULL, when no group
    qualifies.  The moments are therefore computed once, not once per scope.
    """
    scopes = F.array(
        F.struct(F.lit(False).alias("_all"), F.col(key).cast("string").alias("scope")),
        F.struct(F.lit(True).alias("_all"), F.lit(label).alias("scope")),
    )
    scoped = moments.select(
        F.inline(scopes), F.col("cov").cast("double").alias("cov"), (F.col("sx") * F.col("sy")).cast("double").alias("_s")
    )
    anchor = moments.sparkSession.range(1).select(
        F.lit(True).alias("_all"),
        F.lit(label).alias("scope"),
        F.lit(None).cast("double").alias("cov"),
        F.lit(None).cast("double").alias("_s"),
    )
    return (
        scoped.unionByName(anchor)
        .groupBy("_all", "scope")
        .agg(F.try_divide(F.sum("cov"), F.sum("_s")).alias("correlation"))
        .select("scope", "correlation")
    )


def pooled_correlation(df: DataFrame, x: str, y: str, method: str = "mixed", min_n: int = 2) -> DataFrame:
    """One coefficient over all rows, or no row when degenerate."""
    moments = grouped_moments(df, [], x, y, method)
    return grouped_correlation(qualifying(moments, min_n)).select("correlation")


def sample_pearson(df: DataFrame, keys: Sequence[str], x: str, y: str, min_n: int = 2, count_name: str = "n") -> DataFrame:
    """Per group: complete-pair count and sample Pearson coefficient.

    The coefficient is NULL when the group has fewer than ``min_n`` pairs or
    either series is constant.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = (F.col(count_name) >= min_n) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return m.withColumn(
        "correlation", F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    ).drop("_cov", "_sx", "_sy")
