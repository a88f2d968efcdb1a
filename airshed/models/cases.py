"""A Poisson model of monthly disease cases from index levels and spikes.

Monthly cases of the pollution-sensitive diseases per state are joined to
that state-month's mean index and spike share.  A Poisson generalised
linear model (log link) on Spark ML relates them, with month-of-year and
state indicators absorbing seasonality and state size.  The fitted model
reports fitted cases next to the actual ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.categories import DISEASES
from airshed.plans.analyses import monthly_cases, monthly_index


def case_panel(aqi: DataFrame, idsp: DataFrame, diseases=DISEASES) -> DataFrame:
    """State-months with cases, mean index and spike share."""
    x = monthly_cases(idsp, diseases).where(F.col("x").isNotNull()).select("state", "year", "month", F.col("x").alias("cases"))
    y = monthly_index(aqi).select(
        "state", "year", "month", F.col("avg_value").alias("avg_aqi"), (F.col("spikes") / F.col("readings")).alias("spike_share")
    )
    return x.join(y, ["state", "year", "month"]).where(F.col("cases") >= 0)


def fit(panel: DataFrame) -> PipelineModel:
    """Fit the Poisson model on a case panel."""
    stages = [
        StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_ix", "month_ix"], outputCols=["state_oh", "month_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["avg_aqi_scaled", "spike_share", "state_oh", "month_oh"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="cases", featuresCol="features", maxIter=50, regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(_prepared(panel))


def _prepared(panel: DataFrame) -> DataFrame:
    return panel.withColumn("avg_aqi_scaled", F.col("avg_aqi") / F.lit(100.0)).withColumn(
        "month_ix", (F.col("month") - 1).cast("double")
    ).withColumn("cases", F.col("cases").cast("double"))


def fitted_cases(model: PipelineModel, panel: DataFrame) -> DataFrame:
    """Actual and fitted cases per state-month."""
    out = model.transform(_prepared(panel))
    return out.select(
        "state", "year", "month", "avg_aqi", "spike_share",
        F.col("cases").cast("bigint").alias("cases"), F.col("prediction").alias("fitted_cases"),
    )
