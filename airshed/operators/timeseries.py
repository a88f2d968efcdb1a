"""Calendar and time-series operators over dated rows.

Per-row work stays in column expressions; anything ordered in time first
aggregates to one row per (group, day) or (group, month), so windows run
over compact daily or monthly series rather than raw bulletin lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_KEYS = ("year", "month")


def trailing_period(df: DataFrame, date: str, months: int, anchor_df: DataFrame | None = None) -> DataFrame:
    """Rows dated within ``months`` calendar months up to the latest date.

    The latest date is taken over ``anchor_df`` (default: ``df`` itself) as a
    scalar subquery, so the whole thing stays one lazy plan.  29 February
    steps back to 28 February.
    """
    anchor = (anchor_df if anchor_df is not None else df).select(F.max(date)).scalar()
    return df.where(F.col(date).between(F.add_months(anchor, -months), anchor))


def segment_contrast(
    df: DataFrame, keys: Sequence[str], segment: Column, value: str, base: str, other: str
) -> DataFrame:
    """Mean of ``value`` in two segments and the percentage drop from base.

    Returns ``base_avg``, ``other_avg`` and ``drop_pct`` = (base - other) /
    base * 100, all unrounded; a missing segment or zero base gives NULL.
    """
    out = df.groupBy(*keys).agg(
        F.avg(F.when(segment == base, F.col(value))).alias("base_avg"),
        F.avg(F.when(segment == other, F.col(value))).alias("other_avg"),
    )
    return out.withColumn(
        "drop_pct",
        F.try_divide(F.col("base_avg") - F.col("other_avg"), F.col("base_avg")) * F.lit(100.0),
    )


def seasonal_profile(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """Mean and row count of non-NULL ``value`` per group and month of year."""
    return (
        df.where(F.col(value).isNotNull() & F.col(date).isNotNull())
        .groupBy(*keys, F.month(date).alias("month"))
        .agg(F.avg(value).alias("avg_value"), F.count(F.lit(1)).alias("readings"))
    )


def with_month_keys(df: DataFrame, date: str) -> DataFrame:
    """Adds ``year`` and ``month`` of a date column."""
    return df.withColumn("year", F.year(date)).withColumn("month", F.month(date))


def monthly_event_totals(
    df: DataFrame, keys: Sequence[str], date: str, value: str, category: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Sum of ``value`` (NULL if all NULL) and row count per group and month.

    Only rows whose ``category`` is in ``keep`` (exact text) and whose date
    is known are used.
    """
    rows = df.where(F.col(date).isNotNull())
    if category is not None and keep is not None:
        rows = rows.where(F.col(category).isin(*keep))
    return with_month_keys(rows, date).groupBy(*keys, *MONTH_KEYS).agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("reports")
    )


def monthly_level_and_spikes(df: DataFrame, keys: Sequence[str], date: str, value: str, above: float) -> DataFrame:
    """Monthly mean, row count and count strictly above ``above``.

    Rows with a NULL value or an unknown date are left out.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(date).isNotNull())
    return with_month_keys(rows, date).groupBy(*keys, *MONTH_KEYS).agg(
        F.avg(value).alias("avg_value"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col(value) > F.lit(above)).alias("spikes"),
    )


def align_monthly(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two monthly series on their keys plus year and month.

    An inner join keeps only group-months present on both sides; NULL keys
    never match.
    """
    return left.join(right, [*keys, *MONTH_KEYS], how)


def period_growth(df: DataFrame, keys: Sequence[str], periods: Sequence[str], value: str) -> DataFrame:
    """Per-period totals with the fractional change from the previous one.

    The previous period is the group's previous *available* period; gaps
    are not filled.  ``growth`` is NULL for the first period, after a zero or
    NULL total, or when the current total is NULL.
    """
    totals = df.groupBy(*keys, *periods).agg(F.sum(value).alias("total"))
    w = Window.partitionBy(*keys).orderBy(*periods)
    return totals.withColumn("prev_total", F.lag("total").over(w)).withColumn(
        "growth",
        F.try_divide(
            (F.col("total") - F.col("prev_total")).cast("double"), F.col("prev_total").cast("double")
        ),
    )


def previous_year_value(df: DataFrame, keys: Sequence[str], year: str, value: str, name: str) -> DataFrame:
    """Adds the group's ``value`` of exactly ``year - 1`` (NULL if absent)."""
    w = Window.partitionBy(*keys).orderBy(year)
    prev_year = F.lag(year).over(w)
    prev_val = F.lag(value).over(w)
    return df.withColumn(name, F.when(prev_year == F.col(year) - 1, prev_val))


def annual_total(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    year: int | None = None,
    where: Column | None = None,
    scale: float = 1,
) -> DataFrame:
    """Sum of ``value`` per group for one year (or all years), times ``scale``, as column ``name``."""
    rows = df if year is None else df.where(F.col("year") == year)
    if where is not None:
        rows = rows.where(where)
    total = F.sum(value)
    return rows.groupBy(*keys).agg((total * F.lit(scale) if scale != 1 else total).alias(name))


def exceedance_days(df: DataFrame, keys: Sequence[str], date: str, value: str, above: float) -> DataFrame:
    """Distinct dates per group with any value strictly above ``above``."""
    rows = df.where((F.col(value) > F.lit(above)) & F.col(date).isNotNull())
    return rows.groupBy(*keys).agg(F.count_distinct(date).alias("high_days"))


def sized(groups: DataFrame) -> DataFrame:
    """One row per group, to be joined to the rows it was made from, as a shuffle output of its own.

    Without it, Spark knows only the size of the partial aggregates, which grows with the number of
    tasks: it stops broadcasting a few groups, and can't split a hot group in the join that it sorts instead.
    """
    return groups.hint("rebalance")


def days_since_first(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Adds ``first_date`` of each group and the row's ``day_offset`` from it.

    The per-group first dates are aggregated map-side and joined back; the
    planner broadcasts them when small and splits a hot group otherwise.
    """
    first = df.groupBy(*keys).agg(F.min(date).alias("first_date"))
    return df.join(sized(first), list(keys), "inner").withColumn(
        "day_offset", F.datediff(F.col(date), F.col("first_date"))
    )


def daily_series(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """One row per (group, date) with sum, count, mean and max of the value."""
    rows = df.where(F.col(value).isNotNull() & F.col(date).isNotNull())
    return rows.groupBy(*keys, date).agg(
        F.sum(value).alias("day_sum"),
        F.count(F.lit(1)).alias("day_rows"),
        F.avg(value).alias("day_mean"),
        F.max(value).alias("day_max"),
    )


def consecutive_runs(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Labels maximal runs of consecutive calendar dates within each group.

    ``df`` must hold one row per (group, date).  Adds ``run_id``: equal for
    dates in the same run (the classic date-minus-row-number trick).
    """
    w = Window.partitionBy(*keys).orderBy(date)
    return df.withColumn("run_id", F.unix_date(F.col(date)) - F.row_number().over(w))


def rolling_window_mean(daily: DataFrame, keys: Sequence[str], date: str, days: int) -> DataFrame:
    """Mean over all rows in the trailing ``days`` calendar days, per group.

    ``daily`` holds ``day_sum`` and ``day_rows`` per (group, date); the
    window ranges over day numbers so missing days are simply absent.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-(days - 1), 0)
    return daily.withColumn("window_sum", F.sum("day_sum").over(w)).withColumn(
        "window_rows", F.sum("day_rows").over(w)
    ).withColumn("window_mean", F.col("window_sum") / F.col("window_rows"))
