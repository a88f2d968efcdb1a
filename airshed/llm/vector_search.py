"""Nearest vectors by inner product, from vantage-point trees.

The vectors are dealt over shards and the queries over blocks; one task searches one shard for one block, so
neither side has to fit into a task as a whole.  Each task builds a vantage-point tree: a node keeps one
vector and halves the others by their distance from it.  The triangle inequality tells how near to a query
anything in a half can be; a half that can't hold a nearer vector than those found is skipped.

Vectors with many dimensions are all about equally far from each other, and the inequality then skips next to
nothing.  ``factor`` shrinks the distance within which a half is still visited: 1 gives exact results, and less
gives up some neighbours for speed.

The largest inner product becomes the smallest distance with one more coordinate, which brings all vectors of
a shard to the same length.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.storage import stored

#: Distinct vectors in a shard and queries in a block, on average, and the least number of shards.
_SHARD_ROWS, _BLOCK_ROWS, _SHARDS = 32_768, 16_384, 16
#: Vectors in a leaf of a tree, at most.
_LEAF_ROWS = 256


class _Node(NamedTuple):
    """Rows ``start`` to ``end`` of the shard; unless a leaf, its vantage point, its halves and their nearest edges."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    inner: _Node | None = None
    outer: _Node | None = None
    inner_edge: float = 0.0
    outer_edge: float = 0.0


class VantageTree:
    """A vantage-point tree over the rows of ``vectors``; ``order`` lists them as the leaves hold them."""

    def __init__(self, vectors: np.ndarray) -> None:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self._square = float(squares.max())
        self._lifted = np.column_stack([vectors, np.sqrt(np.maximum(self._square - squares, 0))])
        self.order = np.arange(len(vectors))
        self._root = self._build(0, len(vectors), np.random.default_rng(len(vectors)))
        self._rows = vectors[self.order]
        del self._lifted

    def _build(self, start: int, end: int, draw: np.random.Generator) -> _Node:
        if end - start <= _LEAF_ROWS:
            return _Node(start, end)
        rows = self.order[start:end]
        vantage = self._lifted[rows[draw.integers(len(rows))]]
        distances = np.sqrt(np.maximum(2 * self._square - 2 * (self._lifted[rows] @ vantage), 0))
        half = len(rows) // 2
        by_distance = np.argpartition(distances, half)
        self.order[start:end] = rows[by_distance]
        inner_edge, outer_edge = distances[by_distance[:half]].max(), distances[by_distance[half]]
        inner, outer = self._build(start, start + half, draw), self._build(start + half, end, draw)
        return _Node(start, end, vantage[:-1], inner, outer, float(inner_edge), float(outer_edge))

    def search(self, queries: np.ndarray, k: int, factor: float, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` nearest vectors of each query; equal scores go by ``ties``.

        Rows of -1 fill up where there are fewer vectors.
        """
        ties = ties[self.order]
        squares = np.einsum("ij,ij->i", queries, queries) + self._square
        slack = 1e-7 * math.sqrt(float(squares.max(initial=0.0)))
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)

        def scan(node: _Node, some: np.ndarray) -> None:
            new = queries[some] @ self._rows[node.start : node.end].T
            query, row = np.nonzero(new >= scores[some, -1:])
            hit = np.unique(query)
            old = found[some[hit]]
            kept = old >= 0
            query_of = np.concatenate([query, np.repeat(hit, kept.sum(axis=1))])
            score = np.concatenate([new[query, row], scores[some[hit]][kept]])
            row = np.concatenate([row + node.start, old[kept]])
            best = np.lexsort((ties[row], -score, query_of))
            query_of = query_of[best]
            place = np.arange(len(best)) - np.searchsorted(query_of, query_of)
            top = place < k
            at = some[query_of[top]], place[top]
            scores[at], found[at] = score[best][top], row[best][top]

        def visit(node: _Node, some: np.ndarray) -> None:
            if not len(some):
                return
            if node.vantage is None:
                scan(node, some)
                return
            distance = np.sqrt(np.maximum(squares[some] - 2 * (queries[some] @ node.vantage), 0))
            to_inner, to_outer = distance - node.inner_edge, node.outer_edge - distance
            inside = to_inner <= to_outer
            visit(node.inner, some[inside])
            visit(node.outer, some[~inside])
            reach = factor * np.sqrt(np.maximum(squares[some] - 2 * scores[some, -1], 0)) + slack
            visit(node.outer, some[inside & (to_outer <= reach)])
            visit(node.inner, some[~inside & (to_inner <= reach)])

        visit(self._root, np.arange(len(queries)))
        return np.where(found >= 0, self.order[found], -1), scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, *, k: int = 20, factor: float = 0.2) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product with each query row.

    ``vectors`` has vec_id and embedding, an array of numbers; ``is_query`` picks the queries among its rows.
    Every row is a candidate, except for queries with its own vec_id.  Ranks start at 1; equal scores go
    by vec_id.  Scores are computed in double precision from the vectors as stored.

    Null, empty and zero vectors, and those that hold a null or a non-finite number, take no part.
    Vectors of different lengths are never compared.  Repeated rows count once; an id with several
    vectors is several candidates.  Extra columns are ignored.
    """
    rows = vectors.where(_usable(F.col("embedding"))).select(
        "vec_id", "embedding", is_query.alias("is_query"), F.xxhash64("embedding").alias("hash")
    )
    # Of equal vectors only the first k + 1 ids can be among anyone's nearest, so a vector with very many copies costs as much as one.
    by_id = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    distinct = stored(
        rows.withColumn("place", F.dense_rank().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("hash", "embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )
    asked = rows.where("is_query").select("vec_id", "hash", "embedding").distinct()
    queries = stored(asked.groupBy("hash", "embedding").agg(F.min("vec_id").alias("query")))
    shards = max(_SHARDS, math.ceil(distinct.count() / _SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / _BLOCK_ROWS))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        none = pa.table({"query": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        if not len(shard) or not len(block):
            return none
        candidates, wanted = _matrix(shard["embedding"]), _matrix(block["embedding"])
        ids = shard["ids"].combine_chunks()
        first = pa.compute.list_element(ids, 0).to_numpy(zero_copy_only=False)
        found, _ = VantageTree(candidates).search(wanted, k + 1, factor, first)
        query, place = np.nonzero(found >= 0)
        row = found[query, place]
        # Summed row by row, so that a pair's score doesn't depend on the other rows of its task.
        score = (wanted[query] * candidates[row]).sum(axis=1)
        return pa.table({"query": block["query"].combine_chunks().take(pa.array(query)), "ids": ids.take(pa.array(row)), "score": score})

    def dealt(over: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("hash", F.lit(salt)), F.lit(over)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    length = F.size("embedding").alias("length")
    left = distinct.select(length, dealt(shards, 1).alias("shard"), every(blocks).alias("block"), "embedding", "ids")
    right = queries.select(length, every(shards).alias("shard"), dealt(blocks, 2).alias("block"), "embedding", "query")
    tile = ["length", "shard", "block"]
    near = (
        left.groupBy(*tile)
        .cogroup(right.groupBy(*tile))
        .applyInArrow(search, "query long, ids array<long>, score double")
        .select("query", F.explode("ids").alias("vec_id"), "score")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.join(queries, ["hash", "embedding"])
        .select(F.col("vec_id").alias("query_id"), "query")
        .join(lists, "query")
        .select("query_id", F.posexplode(others).alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")
    )
