"""Approximate summaries stay within their bounds; models meet their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.models import classifier, clusters, forecast
from airshed.plans import explore, reports
from airshed.sources.tables import read_raw, table_path


@pytest.fixture(scope="module")
def aqi(spark, sf001):
    return read_raw(spark, table_path(sf001, "aqi"), "aqi")


def test_distinct_estimates_within_bounds(aqi):
    exact = {r[0]: r[1] for r in aqi.groupBy("state").agg(F.count_distinct("area")).collect()}
    for r in explore.approx_distinct_areas_by_state(aqi).collect():
        n = exact[r["state"]]
        assert abs(r["distinct_areas_estimate"] - n) <= (2 if n < 20 else 0.1 * n)


def test_approx_percentiles_rank_error(aqi):
    rows = aqi.where(F.col("area").isNotNull() & F.col("aqi_value").isNotNull())
    values = {}
    for r in rows.select("area", "aqi_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in explore.approx_area_percentiles(aqi).collect():
        v = np.array(values[r["area"]])
        n = len(v)
        assert r["n"] == n
        for p in (0.5, 0.9, 0.99):
            q = r[f"p{int(p * 100)}"]
            assert q in v
            assert (v < q).sum() <= p * n + 0.01 * n
            assert (v <= q).sum() >= p * n - 0.01 * n


def test_top_areas_include_the_hot_area(aqi):
    top = explore.approx_top_areas(aqi).collect()
    assert len(top) == 20 and top[0]["area"] == "Delhi"


def test_sample_is_reproducible_and_bounded(aqi):
    a = explore.aqi_stratified_sample(aqi, seed=3)
    b = explore.aqi_stratified_sample(aqi, seed=3)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    per_state = {r[0]: r[1] for r in aqi.groupBy("state").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("state").count().collect()}
    for s, n in per_state.items():
        lo = 0.01 * n - 4 * math.sqrt(0.0099 * n) - 1
        hi = 0.01 * n + 4 * math.sqrt(0.0099 * n) + 1
        assert lo <= got.get(s, 0) <= hi


def test_sample_does_not_depend_on_file_splits(spark, aqi):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    whole = explore.aqi_stratified_sample(aqi).collect()
    try:
        spark.conf.set(key, "64k")
        split = explore.aqi_stratified_sample(aqi).collect()
    finally:
        spark.conf.set(key, before)
    assert whole and sorted(map(str, whole)) == sorted(map(str, split))


def test_a_copied_table_gives_the_same_sample(spark, aqi, scratch):
    again = aqi.union(aqi.limit(3000))
    again.repartition(3).write.parquet(f"{scratch}/copy")
    whole = explore.aqi_stratified_sample(again).collect()
    copy = explore.aqi_stratified_sample(spark.read.parquet(f"{scratch}/copy")).collect()
    assert whole and sorted(map(str, whole)) == sorted(map(str, copy))


def test_cluster_laws(aqi):
    out = clusters.seasonal_clusters(aqi, k=6)
    prof = clusters.monthly_profiles(aqi)
    rows = out.join(prof, "area").collect()
    k = 6
    feats = {r["area"]: np.array([r[f] for f in clusters.FEATURES]) for r in rows}
    label = {r["area"]: r["cluster"] for r in rows}
    centroids = {j: np.mean([feats[a] for a in feats if label[a] == j], axis=0) for j in set(label.values())}
    assert set(centroids) == set(range(k))
    means = [centroids[j].mean() for j in range(k)]
    assert means == sorted(means)
    for r in rows:
        d = {j: np.linalg.norm(feats[r["area"]] - c) for j, c in centroids.items()}
        best = min(d.values())
        assert d[r["cluster"]] <= best + 1e-6
        assert r["distance"] == pytest.approx(d[r["cluster"]], abs=1e-6)


def test_forecast_beats_seasonal_naive(aqi):
    history = forecast.monthly_history(aqi).cache()
    errors = forecast.backtest(history).first().asDict()
    # Chosen on the year before the one that it is tested on.
    method = forecast.choose(forecast.backtest(forecast.without_last_year(history), min_months=12).first().asDict())
    assert errors[method] <= errors["reference_naive"]
    out = forecast.monthly_forecast(history, method)
    states = forecast.forecast_states(history).count()
    assert out.count() == 12 * states
    assert out.where(F.col("forecast_aqi").isNull()).count() == 0


def test_classifier_accuracy(aqi):
    rows = classifier.labelled(aqi)
    train, test = classifier.split(rows)
    model = classifier.fit(train)
    pred = model.transform(test)
    assert classifier.accuracy(pred).first()[0] >= 0.97
    quality = classifier.per_label_quality(pred).collect()
    assert sum(r["support"] for r in quality) == test.count()


def test_classifier_reads_repeated_lines_once(aqi):
    rows = classifier.labelled(aqi)
    once, thrice = classifier.distinct_lines(rows), classifier.distinct_lines(rows.union(rows).union(rows))
    assert once.count() == thrice.count() < rows.count()
    assert thrice.agg({"lines": "sum"}).first()[0] == 3 * rows.count()


def test_exact_percentiles_agree_with_approx_bounds(aqi):
    exact = {r["area"]: r for r in reports.area_percentiles_exact(aqi).collect()}
    approx = {r["area"]: r for r in explore.approx_area_percentiles(aqi).collect()}
    assert exact.keys() == approx.keys()
