"""Monthly index forecasts per state, chosen by a backtest.

The history is each state's mean index per calendar month.  A handful of
seasonal models are fitted with ordinary aggregations and joins over that
monthly series.  The one with the lowest mean absolute error in the last year but
one is chosen; its error is then measured on the last year, which had no part in
the choice, and it is refitted on the full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import parse_date

CANDIDATES = ("seasonal_naive", "climatology", "climatology_level", "naive_drift", "blend")


def monthly_history(aqi: DataFrame) -> DataFrame:
    """Mean non-NULL index per (non-NULL state, month index); index = year * 12 + month - 1."""
    d = parse_date("date", aqi.schema["date"].dataType)
    rows = aqi.withColumn("_d", d).where(
        F.col("state").isNotNull() & F.col("aqi_value").isNotNull() & F.col("_d").isNotNull()
    )
    return rows.groupBy("state", (F.year("_d") * 12 + F.month("_d") - 1).alias("idx")).agg(
        F.avg("aqi_value").alias("y")
    )


def _moy(idx: Column) -> Column:
    return F.pmod(idx, F.lit(12)) + 1


def _fit_predict(history: DataFrame, train_end: Column, targets: DataFrame) -> DataFrame:
    """Every candidate's forecast for ``targets`` (state, idx) from months <= train_end."""
    train = history.where(F.col("idx") <= train_end)
    clim = train.groupBy("state", _moy(F.col("idx")).alias("moy")).agg(F.avg("y").alias("clim"))
    last12 = train.where(F.col("idx") > train_end - 12).groupBy("state").agg(F.avg("y").alias("lvl_last"))
    prev12 = (
        train.where((F.col("idx") > train_end - 24) & (F.col("idx") <= train_end - 12))
        .groupBy("state")
        .agg(F.avg("y").alias("lvl_prev"))
    )
    clim_mean = clim.groupBy("state").agg(F.avg("clim").alias("clim_mean"))
    state_mean = train.groupBy("state").agg(F.avg("y").alias("state_mean"))
    t = targets.withColumn("moy", _moy(F.col("idx")))
    # The same calendar month in the last training year (or the year before it, for
    # targets more than 12 months past the training end).
    naive_idx = F.col("idx") - F.lit(12) * F.ceil((F.col("idx") - train_end) / F.lit(12.0)).cast("int")
    t = t.withColumn("naive_idx", naive_idx)
    naive = train.select("state", F.col("idx").alias("naive_idx"), F.col("y").alias("naive"))
    j = (
        t.join(naive, ["state", "naive_idx"], "left")
        .join(clim, ["state", "moy"], "left")
        .join(last12, "state", "left")
        .join(prev12, "state", "left")
        .join(clim_mean, "state", "left")
        .join(state_mean, "state", "left")
    )
    base = F.coalesce(F.col("clim"), F.col("state_mean"))
    naive_or_base = F.coalesce(F.col("naive"), base)
    level = F.coalesce(F.col("lvl_last") - F.col("clim_mean"), F.lit(0.0))
    drift = F.coalesce(F.col("lvl_last") - F.col("lvl_prev"), F.lit(0.0))
    return j.select(
        "state",
        "idx",
        naive_or_base.alias("seasonal_naive"),
        base.alias("climatology"),
        (base + level).alias("climatology_level"),
        (naive_or_base + drift).alias("naive_drift"),
        ((naive_or_base + base + level) / 2).alias("blend"),
        F.col("naive").alias("_reference_naive"),
    )


def forecast_states(history: DataFrame, min_months: int = 24) -> DataFrame:
    """States with at least ``min_months`` months of history."""
    return history.groupBy("state").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_months).select("state")


def backtest(history: DataFrame, horizon: int = 12, min_months: int = 24) -> DataFrame:
    """Mean absolute error of each candidate and of the seasonal naive reference.

    The reference is the same month one year earlier, scored on the
    state-months where it exists; candidates are scored on every
    state-month with an actual value.  The states are those that get a forecast.
    """
    last = history.select(F.max("idx")).scalar()
    train_end = last - horizon
    states = forecast_states(history, min_months)
    actual = history.where(F.col("idx") > train_end).join(states, "state", "left_semi")
    pred = _fit_predict(history, train_end, actual.select("state", "idx")).join(actual, ["state", "idx"])
    errs = [F.avg(F.abs(F.col(c) - F.col("y"))).alias(c) for c in CANDIDATES]
    errs.append(F.avg(F.abs(F.col("_reference_naive") - F.col("y"))).alias("reference_naive"))
    return pred.agg(*errs, F.count(F.lit(1)).alias("state_months"))


def without_last_year(history: DataFrame) -> DataFrame:
    """The history up to 12 months before its end, on which a model can be chosen before it is tested."""
    return history.where(F.col("idx") <= history.select(F.max("idx") - 12).scalar())


def choose(errors: dict) -> str:
    """The candidate with the lowest backtest error (seasonal naive on ties)."""
    scored = [(errors[c], i, c) for i, c in enumerate(CANDIDATES) if errors.get(c) is not None]
    return min(scored)[2] if scored else "seasonal_naive"


def monthly_forecast(history: DataFrame, method: str, horizon: int = 12, min_months: int = 24) -> DataFrame:
    """Forecast the ``horizon`` months after the latest month, by ``method``."""
    last = history.select(F.max("idx")).scalar()
    states = forecast_states(history, min_months)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    targets = states.select("state", steps).select("state", (last + F.col("_h")).alias("idx"))
    pred = _fit_predict(history, last, targets)
    return pred.select(
        "state",
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.pmod(F.col("idx"), F.lit(12)) + 1).cast("int").alias("month"),
        F.col(method).alias("forecast_aqi"),
    )
