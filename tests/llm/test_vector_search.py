"""Nearest vectors against the inner products of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from airshed.llm import vector_search
from airshed.llm.vector_search import nearest_vectors

VECTORS = "vec_id long, embedding array<float>, score string"


def _exact(rows, k):
    """The k nearest of each vector whose id is even: rank, id and score."""
    usable = {(i, tuple(v)) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = []
    for query, v in usable:
        if query % 2 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != query and len(w) == len(v)]
            out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_exact_results_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "_BLOCK_ROWS", 40)
    draw = random.Random(3)
    # Whole numbers, so that many scores are equal and exact.
    rows = [(i, [float(draw.randint(-3, 3)) for _ in range(4)], None) for i in range(300)]
    rows += [(i, [2.0, 1.0, 0.0, -1.0], None) for i in range(300, 360)]
    rows += [(400, None, None), (401, [], None), (402, [0.0] * 4, None), (403, [1.0, None, 1.0, 1.0], None)]
    rows += [(404, [1.0, math.nan, 1.0, 1.0], None), (405, [math.inf, 1.0, 1.0, 1.0], None), (406, [1.0, 2.0], None), (407, [3.0, 1.0], None)]
    rows += rows[:3]
    found = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0, k=7, factor=1.0).collect()
    assert sorted(map(tuple, found)) == _exact(rows, 7)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 0.0], None), (1, [0.5, 0.0], None), (2, [-1.0, 0.0], None)]
    found = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest_vectors(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


def test_recall_without_structure(spark):
    vectors = np.random.default_rng(4).normal(size=(8000, 64)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], VECTORS)
    found = nearest_vectors(rows, F.col("vec_id") % 80 == 0).toPandas()
    scores = vectors[::80].astype(np.float64) @ vectors.T.astype(np.float64)
    scores[np.arange(100), np.arange(100) * 80] = -np.inf
    nearest = {(i * 80, j) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for j in row}
    assert len(found) == 2000
    assert len(nearest & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(nearest)
