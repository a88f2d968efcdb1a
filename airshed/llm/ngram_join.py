"""Near duplicates by an exact Jaccard join on word n-grams.

The join is a sparse product of the document-by-n-gram matrix with its transpose: entry (x, y)
counts the n-grams that two documents share.  Computing all of it would be hopeless, so size-derived
bounds discard almost everything first, and what is left is multiplied in blocks:

1. Documents with equal n-gram sets form one class; only one per class goes on.
2. A document with n n-grams can only have a partner if at least ``threshold * n`` of them occur
   elsewhere.  Counting over a fixed share of the hash range already shows most documents to
   have too many n-grams of their own; they are done.
3. Of the others, the rarest ``n - ceil(threshold * n) + 1`` n-grams must include one that a partner
   has too.  Documents connected by such n-grams form a block.
4. Each block is multiplied: overlap counts of one document against all others at a time, in
   tiles of bounded size, skipping pairs already known to be connected.

No pair is lost: every bound is a necessary condition of the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.storage import stored
from airshed.llm.words import distinct_windows, mix, text_slices

#: Share of the hash range that step 2 looks at.  More shuffles more, less lets more documents pass.
_SEEN = 3 / 8
_SEEN_BELOW = np.uint64(int(_SEEN * 2**64))
#: N-grams that one task of step 2 counts, on average, and the least number of such tasks.
_PART, _PARTS = 1_000_000, 64
#: N-grams and documents that each side of a tile of step 4 holds, on average.
_TILE_GRAMS, _TILE_DOCUMENTS = 1_000_000, 2_000
#: Chosen documents whose ids are broadcast to the scan of the texts; more are joined by a shuffle.
_BROADCAST_IDS = 1_000_000
_MANY = np.int64(0)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices with the text index and hash of each distinct n-gram, and per text their number and the class."""
    for rows, texts in text_slices(batch):
        w = distinct_windows([t.lower().split() for t in texts], size)
        n = np.bincount(w.text, minlength=len(texts))
        total = np.zeros(len(texts), np.uint64)
        np.add.at(total, w.text, mix(w.hash))
        yield rows, w.text, w.hash, n, mix(total + n.astype(np.uint64)).view(np.int64)


def ngram_classes(documents: DataFrame, *, size: int = 5) -> DataFrame:
    """(doc_id, n, seen, class): number of distinct n-grams, how many of them step 2 looks at, and a hash of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text, hashes, n, kind in _sets(batch, size):
                seen = np.bincount(text[hashes < _SEEN_BELOW], minlength=len(n))
                yield pa.record_batch([rows.column("doc_id"), pa.array(n), pa.array(seen), pa.array(kind)], ["doc_id", "n", "seen", "class"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, seen long, class long")


def _shared_counts(documents: DataFrame, size: int, parts: int) -> DataFrame:
    """(class, shared): how many of a class's n-grams in the looked-at range occur in another class.

    N-grams travel as arrays, one per task and part of the hash range: 32 bits of each hash, which
    may only make a few more count as shared, and each class with the length of its run.  One that
    several classes of a task have is counted there and sent once, so a frequent n-gram costs
    each task one entry.
    """
    width = np.uint64(int(_SEEN * 2**64) // parts + 1)
    scale = np.uint64(int(width) // 2**32 + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text, hashes, _, kind in _sets(batch, size):
                keep = hashes < _SEEN_BELOW
                h, k = _distinct_pairs(hashes[keep], kind[text[keep]])
                first, several = _runs(h)
                found, counts = np.unique(k[several], return_counts=True)
                rows = [(-1 - int(found[0]) % parts, found.tobytes(), counts.astype(np.uint32).tobytes(), b"")] if len(found) else []
                h, k = h[first], np.where(several, _MANY, k)[first]
                part = (h // width).astype(np.int64)
                order = np.lexsort((k, part))
                h, k, part = (h % width // scale).astype(np.uint32)[order], k[order], part[order]
                cut = np.flatnonzero(np.diff(part, prepend=-1))
                for i, j in zip(cut, [*cut[1:], len(h)]):
                    run = np.flatnonzero(_runs(k[i:j])[0])
                    lengths = np.diff(run, append=j - i).astype(np.uint32)
                    rows.append((int(part[i]), k[i:j][run].tobytes(), lengths.tobytes(), h[i:j].tobytes()))
                if rows:
                    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "k", "n", "h"])

    def count(table: pa.Table) -> pa.Table:
        k, n, h = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("k", np.int64), ("n", np.uint32), ("h", np.uint32)))
        if table["part"][0].as_py() < 0:
            return pa.table({"class": k, "shared": n.astype(np.int64)})
        h, k = _distinct_pairs(h, np.repeat(k, n))
        _, several = _runs(h)
        found, counts = np.unique(k[several & (k != _MANY)], return_counts=True)
        return pa.table({"class": found, "shared": counts})

    sent = documents.select("doc_id", "text").mapInArrow(send, "part int, k binary, n binary, h binary")
    return sent.groupBy("part").applyInArrow(count, "class long, shared long")


def _distinct_pairs(h: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((k, h))
    h, k = h[order], k[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (k[1:] != k[:-1])
    return h[new], k[new]


def _runs(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values: which is the first of its run, and which runs have several members."""
    same = h[1:] == h[:-1]
    first = np.append(True, ~same)[: len(h)]
    several = np.zeros(len(h), bool)
    several[1:] |= same
    several[:-1] |= same
    return first, several


def _multiply(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the documents of a tile wherever two of them reach the threshold.

    A document's n-grams are looked up in those of all others at once.  Members of the largest
    connected group are skipped once it is clear that every open pair has its other side outside.
    """
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    ids = ids[order]
    sets = table["grams"].combine_chunks()
    lists = [np.frombuffer(sets[int(i)].as_buffer(), np.uint64) for i in order]
    n = np.fromiter(map(len, lists), np.int64, len(lists))
    _, column = np.unique(np.concatenate(lists), return_inverse=True)
    starts = np.cumsum(n) - n
    group = np.arange(len(ids))
    done = np.zeros(len(ids), bool)
    marked = np.zeros(int(column.max()) + 1, bool)
    sizes = np.ones(len(ids), np.int64)
    while True:
        open_ = np.flatnonzero(~done & (group != int(sizes.argmax())))
        if not len(open_):
            break
        x = int(open_[0])
        mine = column[starts[x] : starts[x] + n[x]]
        marked[mine] = True
        shared = np.add.reduceat(marked[column], starts, dtype=np.int64)
        marked[mine] = False
        done[x] = True
        linked = np.unique(group[100 * shared >= percent * (n + n[x] - shared)])
        root = int(linked[0])
        sizes[root] = sizes[linked].sum()
        sizes[linked[1:]] = 0
        group[np.isin(group, linked)] = root
    moved = group != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[group[moved]]})


def near_duplicates(documents: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Two documents are linked when their sets of ``size``-word n-grams have a Jaccard similarity of at
    least ``percent`` / 100; component_id is the smallest doc_id reachable over links.  A text with
    fewer words is one n-gram.  A null or empty text has no n-grams and no links.  Repeated rows
    are documents with equal sets.  Extra columns are ignored.
    """
    rows = stored(ngram_classes(documents, size=size))
    classes = rows.where("n > 0").groupBy("class", "n", "seen").agg(F.min("doc_id").alias("id"))
    parts = max(_PARTS, math.ceil(_SEEN * (rows.agg(F.sum("n")).first()[0] or 0) / _PART))
    spare = F.expr(f"n - ceil({percent} * n / 100)")
    shared = _shared_counts(documents, size, parts).groupBy("class").agg(F.sum("shared").alias("shared"))
    left = stored(
        classes.join(shared, "class", "left").where(F.col("seen") - F.coalesce("shared", F.lit(0)) <= spare).select("id", "class")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, text, hashes, n, _ in _sets(batch, size):
                cuts = np.split(hashes, np.cumsum(n)[:-1])
                yield pa.record_batch(
                    [found.column("doc_id"), pa.array(n), pa.array([c.tobytes() for c in cuts], pa.binary())], ["id", "n", "grams"]
                )

    ids = left.select(F.col("id").alias("doc_id"))
    ids = F.broadcast(ids) if left.count() <= _BROADCAST_IDS else ids
    chosen = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    matrix = stored(chosen.mapInArrow(sets, "id long, n long, grams binary").dropDuplicates(["id"]))

    block = connected_components(_rare_links(matrix, spare))
    sized = matrix.select("id", "n").join(block.withColumnRenamed("node", "id"), "id")
    sides = F.greatest(F.sum("n") / _TILE_GRAMS, F.count("*") / _TILE_DOCUMENTS)
    tiles = sized.groupBy("component").agg(F.ceil(sides).cast("int").alias("k"))
    placed = (
        matrix.join(block.withColumnRenamed("node", "id"), "id")
        .join(tiles, "component")
        .withColumn("mine", F.when(F.col("k") <= 2, 0).otherwise(F.pmod(F.xxhash64("id"), "k")))
        .withColumn("other", F.explode(F.when(F.col("k") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("k") - 1).cast("array<int>"))))
        .select("component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "id", "grams")
    )
    links = placed.groupBy("component", "i", "j").applyInArrow(lambda t: _multiply(t.select(["id", "grams"]), percent), "a long, b long")
    found = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("joined"))
    labels = classes.join(found, "id", "left").select("class", F.coalesce("joined", "id").alias("component_id"))
    return rows.join(labels, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _rare_links(matrix: DataFrame, spare: Column) -> DataFrame:
    """(a, b): documents that share one of their rarest n-grams, as a star per n-gram."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, grams in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "grams"))):
                h = np.frombuffer(grams, np.int64)
                yield pa.record_batch([pa.array(np.full(len(h), ids)), pa.array(np.full(len(h), n)), pa.array(h)], ["id", "n", "h"])

    grams = matrix.mapInArrow(spread, "id long, n long, h long")
    frequent = stored(grams.groupBy("h").agg(F.count("*").alias("df")).where("df > 1"))
    # N-grams of one document only come first in the order of rarity and match nothing.
    rare = (
        grams.join(frequent, "h")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("shared"))
        .select("id", F.explode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), spare + 1 - F.col("n") + F.size("shared")).cast("int"))).alias("g"))
        .select("id", F.col("g.h").alias("h"))
    )
    rare = stored(rare)
    heads = stored(rare.groupBy("h").agg(F.min("id").alias("b"), F.count("*").alias("df")).where("df > 1").drop("df"))
    return rare.join(heads, "h").select(F.col("id").alias("a"), "b").distinct()
