"""Grouping areas by the shape of their yearly pollution cycle.

Each area is described by its 12 month-of-year mean index values.  Spark
ML's k-means finds the clusters; a few Lloyd refinement passes in plain
DataFrame code then make the result exact: every area sits in the cluster
whose centroid (the mean of its members) is nearest, ties to the lower
number.  Only the k centroids (k x 12 numbers) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import parse_date

MONTHS = list(range(1, 13))
FEATURES = [f"m{m:02d}" for m in MONTHS]


def monthly_profiles(aqi: DataFrame) -> DataFrame:
    """Per area, the mean index of each month of year, for areas with all 12."""
    rows = aqi.withColumn("_d", parse_date("date", aqi.schema["date"].dataType)).where(
        F.col("area").isNotNull() & F.col("aqi_value").isNotNull() & F.col("_d").isNotNull()
    )
    means = rows.groupBy("area", F.month("_d").alias("month")).agg(F.avg("aqi_value").alias("v"))
    wide = means.groupBy("area").pivot("month", MONTHS).agg(F.first("v"))
    wide = wide.select("area", *[F.col(str(m)).alias(f) for m, f in zip(MONTHS, FEATURES)])
    return wide.where(F.greatest(*[F.col(f).isNull() for f in FEATURES]) == F.lit(False))


def _sq_dist(center: list[float]) -> Column:
    return sum((F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(FEATURES, center))


def _nearest(centers: list[list[float]]) -> Column:
    """Struct (squared distance, cluster) of the nearest centre; ties to lower id."""
    return F.least(*[F.struct(_sq_dist(c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)])


def _centroids(assigned: DataFrame, k: int, previous: list[list[float]]) -> list[list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
    found = {r["cluster"]: [r[f] for f in FEATURES] for r in rows}
    return [found.get(j, previous[j]) for j in range(k)]


def seasonal_clusters(aqi: DataFrame, k: int = 6, seed: int = 7, max_refine: int = 1000) -> DataFrame:
    """Assign each fully-profiled area to one of ``k`` seasonal clusters.

    Returns ``area``, ``cluster`` (0..k-1, numbered by ascending centroid
    mean) and ``distance`` to the own centroid.  Refinement ends when no area
    changes cluster; it is an error if that takes over ``max_refine`` passes.
    """
    profiles = monthly_profiles(aqi).persist()
    try:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(profiles)
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        k = len(centers)
        assigned = None
        for _ in range(max_refine):
            assigned = profiles.withColumn("_n", _nearest(centers)).withColumn("cluster", F.col("_n.j"))
            updated = _centroids(assigned, k, centers)
            moved = profiles.where(_nearest(centers)["j"] != _nearest(updated)["j"]).limit(1).count()
            centers = updated
            if not moved:
                assigned = profiles.withColumn("_n", _nearest(centers)).withColumn("cluster", F.col("_n.j"))
                break
        else:
            raise RuntimeError(f"areas still change cluster after {max_refine} passes")
        order = sorted(range(k), key=lambda j: (sum(centers[j]) / len(FEATURES), j))
        renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
        return assigned.select(
            "area",
            renumber[F.col("cluster")].cast("int").alias("cluster"),
            F.sqrt(F.col("_n.d")).alias("distance"),
        )
    finally:
        profiles.unpersist()
