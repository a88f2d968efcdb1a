"""Exact counts of distinct rows without shuffling whole rows.

Counting exact repeats needs every row compared with every other, which a
plain ``groupBy(*all_columns)`` does by shuffling the whole table.  Here
each row is first reduced to a 128-bit fingerprint (two chained 64-bit
xxHash values).  Rows whose fingerprint occurs once cannot equal any other
row, so they are distinct for certain.  Only rows sharing a fingerprint
(the repeats, plus any hash collisions) are grouped by their full content,
which keeps the count exact while the big shuffle carries 16 bytes a row.
NULLs compare equal, as in ``SELECT DISTINCT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = [F.col(c) for c in columns]
    return df.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.xxhash64(F.lit("salt"), *cols))


def row_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``total_rows`` and ``distinct_rows`` (exact).

    Rows are compared on ``columns`` (all columns by default).  The result
    is lazy: the count of unique fingerprints and the count of distinct
    rows among shared fingerprints are combined by a union and a sum, so
    nothing runs until the row is asked for, and both branches read the
    same fingerprint aggregation.
    """
    columns = list(columns or df.columns)
    hashed = _fingerprint(df, columns)
    per_hash = hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_k"))
    zero = F.lit(0).cast("bigint")
    summary = per_hash.agg(
        F.sum("_k").cast("bigint").alias("total_rows"),
        F.count_if(F.col("_k") == 1).cast("bigint").alias("_unique"),
        zero.alias("_shared"),
    )
    shared = per_hash.where(F.col("_k") > 1).select("_h1", "_h2")
    candidates = hashed.join(shared, ["_h1", "_h2"], "left_semi").select(*columns)
    shared_groups = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("_k")).agg(
        zero.alias("total_rows"), zero.alias("_unique"), F.count(F.lit(1)).cast("bigint").alias("_shared")
    )
    both = summary.unionByName(shared_groups).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("total_rows", "_unique", "_shared")]
    )
    return both.select("total_rows", (F.col("_unique") + F.col("_shared")).alias("distinct_rows"))
