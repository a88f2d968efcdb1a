"""Learning the stored air-quality category from a bulletin line.

A decision tree on Spark ML learns the category from the index value (and
the station count and month), which recovers the band thresholds.  The
tree is trained on lines dated before a cut-off date and scored on the
lines from then on; per-category precision and recall come from one
aggregation over the predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.categories import STATUSES
from airshed.functions.dates import parse_date

FEATURES = ("value_or_missing", "value_missing", "stations", "month")


def labelled(aqi: DataFrame) -> DataFrame:
    """Lines with a recognised category, a parsed date and model features."""
    d = parse_date("date", aqi.schema["date"].dataType)
    status = F.lower(F.trim("air_quality_status"))
    label = None
    for i, name in enumerate(STATUSES):
        cond = status == F.lit(name.lower())
        label = F.when(cond, F.lit(float(i))) if label is None else label.when(cond, F.lit(float(i)))
    return (
        aqi.withColumn("_d", d)
        .withColumn("label", label)
        .where(F.col("label").isNotNull() & F.col("_d").isNotNull())
        .withColumn("value_or_missing", F.coalesce(F.col("aqi_value"), F.lit(-1.0)))
        .withColumn("value_missing", F.col("aqi_value").isNull().cast("double"))
        .withColumn("stations", F.coalesce(F.col("number_of_monitoring_stations"), F.lit(-1)).cast("double"))
        .withColumn("month", F.month("_d").cast("double"))
    )


def fit(train: DataFrame, max_depth: int = 8, max_bins: int = 1024) -> PipelineModel:
    """Fit the feature assembler and decision tree.

    Lines with equal features and category are one row that weighs as much as all of them, so the
    rows that the tree reads once per level are few, or else spread over tasks by the shuffle.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    tree = DecisionTreeClassifier(
        labelCol="label", featuresCol="features", weightCol="lines", maxDepth=max_depth, maxBins=max_bins, seed=1
    )
    return Pipeline(stages=[assembler, tree]).fit(distinct_lines(train))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Each combination of features and category once, with its number of lines."""
    return rows.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("lines"))


def per_label_quality(predictions: DataFrame) -> DataFrame:
    """Precision, recall and support per label present in the test rows."""
    names = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), F.col("_i").cast("int") + 1)
    actual = predictions.groupBy(F.col("label").alias("_i")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("label") == F.col("prediction")).alias("_tp")
    )
    predicted = predictions.groupBy(F.col("prediction").alias("_i")).agg(F.count(F.lit(1)).alias("_pred"))
    out = actual.join(predicted, "_i", "left")
    return out.select(
        names.alias("label"),
        F.try_divide(F.col("_tp").cast("double"), F.col("_pred").cast("double")).alias("precision"),
        F.try_divide(F.col("_tp").cast("double"), F.col("support").cast("double")).alias("recall"),
        "support",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: the share of test rows predicted correctly."""
    return predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def split(rows: DataFrame, cutoff: str = "2025-04-01") -> tuple[DataFrame, DataFrame]:
    """Train rows (dated before ``cutoff``) and test rows (from it on)."""
    c = F.lit(cutoff).cast("date")
    return rows.where(F.col("_d") < c), rows.where(F.col("_d") >= c)
