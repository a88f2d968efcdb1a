"""Benchmark decontamination by latent semantic retrieval.

Training documents that contain a benchmark's passages, word for word or reworded, spoil its scores.
Passages are compared in a latent space: a randomised singular value decomposition of the
TF-IDF matrix of passages, in which reworded text stays close.  Windows of every document whose
cosine with a benchmark item is high enough are candidates.  Two checks decide on them: the longest
common subsequence of words, and the answer, which must occur in the document's passage.

Word weights, the decomposition, the search and both checks cover every document in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored
from airshed.llm.words import hash_words, mix, text_slices

#: Words are hashed to so many columns of the TF-IDF matrix.
_COLUMNS = 1 << 16
#: Windows of two steps: any run of up to _STEP words lies within one window.
_STEP = 16
_STRIPES = 64
#: Words in a larger share of passages say nothing about what a passage is about.
_COMMON = 0.02
#: Passages that are multiplied at once.
_ROWS = 4096
#: Words in more of these passages are added up one by one.
_FREQUENT = 32
#: Passages per task of the decomposition, on average: each task sends sums of a fixed size.
_TASK_PASSAGES = 1_000_000
_PUNCTUATION = b".,;:!?\"'()[]{}|"


def _passage_words(texts: list[bytes]) -> list[list[bytes]]:
    """Words in lower case, accented letters included, without punctuation."""
    return [t.translate(None, _PUNCTUATION).decode("utf-8", "replace").lower().encode().split() for t in texts]


class _Steps(NamedTuple):
    """Words of several texts cut into steps: each word's column, each step's first word and text."""

    column: np.ndarray
    start: np.ndarray
    text: np.ndarray


def _steps(words: list[list[bytes]]) -> _Steps:
    counts = np.fromiter(map(len, words), np.int64, len(words))
    n = -(-counts // _STEP)
    text = np.repeat(np.arange(len(words)), n)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    start = np.repeat(np.cumsum(counts) - counts, n) + inside * _STEP
    column = (hash_words([w for text in words for w in text]) % np.uint64(_COLUMNS)).astype(np.int64)
    return _Steps(column, start, text)


def distinct_passages(documents: DataFrame) -> DataFrame:
    """The different passages of all texts, each as the columns of its words: 16 bits for each of up to ``_STEP`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch):
                s = _steps(_passage_words(texts))
                if len(s.start):
                    # One row per passage: its columns in order, each once, filled up with the greatest.
                    passage = np.repeat(np.arange(len(s.start)), np.diff(s.start, append=len(s.column)))
                    table = np.full((len(s.start), _STEP), -1, np.int32)
                    table[passage, np.arange(len(s.column)) - s.start[passage]] = s.column
                    greatest = table.max(axis=1, keepdims=True)
                    table = np.where(table < 0, greatest, table)
                    table.sort(axis=1)
                    table[:, 1:] = np.where(table[:, 1:] == table[:, :-1], greatest, table[:, 1:])
                    table.sort(axis=1)
                    keys = table.astype(np.uint16).view(np.int64)
                    yield pa.record_batch([pa.array(np.ascontiguousarray(k)) for k in keys.T], list("abcd"))

    return documents.select("text").mapInArrow(run, "a long, b long, c long, d long").distinct()


def _passage_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The columns of each passage's words, and which of them are there for the first time."""
    table = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in "abcd"], axis=1).view(np.uint16)
    new = np.ones(table.shape, bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return table, new


def word_weights(passages: DataFrame, benchmark: DataFrame) -> tuple[np.ndarray, int]:
    """Log inverse passage frequency of each column, 0 for common words, and the number of ``passages``.

    Copies of a passage count once.  A passage pasted into many texts has other words around it in each
    and still makes its own words common, so an item of the benchmark that would keep less than half of
    its words keeps the weights of them all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COLUMNS, np.int64)
        passages = 0
        for batch in batches:
            table, new = _passage_columns(batch)
            total += np.bincount(table[new], minlength=_COLUMNS)
            passages += len(table)
        some = np.append(np.flatnonzero(total), _COLUMNS)
        yield pa.record_batch([pa.array(some), pa.array(np.append(total[some[:-1]], passages))], ["column", "n"])

    found = passages.mapInArrow(count, "column long, n long").groupBy("column").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(_COLUMNS + 1)
    n[found["column"]] = found["n"]
    # Above 0 even for a word in every passage.
    weights = np.log1p((n[-1] + 1) / (n[:-1] + 1)).astype(np.float32)
    common = n[:-1] > _COMMON * n[-1]

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.zeros(_COLUMNS, bool)
        for batch in batches:
            for _, texts in text_slices(batch):
                for words in filter(None, _passage_words(texts)):
                    column = (hash_words(words) % np.uint64(_COLUMNS)).astype(np.int64)
                    if 2 * np.count_nonzero(common[column]) > len(column):
                        keep[column] = True
        yield pa.record_batch([pa.array(np.flatnonzero(keep))], ["column"])

    kept = benchmark.select("text").mapInArrow(needed, "column long").distinct().toPandas()["column"].to_numpy(np.int64)
    common[kept] = False
    return np.where(common, np.float32(0), weights), int(n[-1])


def _summed_over_tasks(passages: DataFrame, weights: np.ndarray, width: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The sum (columns x ``width``) of what ``add(out, table, value)`` adds to ``out`` for all passages.

    ``table`` has the columns of each passage's words, ``value`` their TF-IDF weights.  Tasks send their
    sums in stripes, which are added up on the executors.
    """
    height = _COLUMNS // _STRIPES
    shape = "stripe int, part binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((_COLUMNS, width), np.float32)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                table, new = _passage_columns(part)
                value = weights[table] * new
                norm = np.maximum(np.linalg.norm(value, axis=1, keepdims=True), 1e-6)
                value *= part.column("weight").to_numpy(zero_copy_only=False).astype(np.float32)[:, None] / norm
                add(out, table, value)
        for i in range(_STRIPES):
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([out[i * height : (i + 1) * height].tobytes()])], ["stripe", "part"])

    def total(table: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(p.as_buffer(), np.float32) for p in table["part"])
        return pa.table({"stripe": table["stripe"][:1], "part": [added.tobytes()]})

    out = np.zeros((_COLUMNS, width), np.float32)
    for row in passages.mapInArrow(run, shape).groupBy("stripe").applyInArrow(total, shape).collect():
        out[row["stripe"] * height : (row["stripe"] + 1) * height] = np.frombuffer(row["part"], np.float32).reshape(height, width)
    return out


def _add_transposed(out: np.ndarray, table: np.ndarray, value: np.ndarray, product: np.ndarray) -> None:
    """Add each passage's row of ``product``, times the word's value, to the row of ``out`` of each of its words."""
    at = np.flatnonzero(value)
    order = np.argsort(table.ravel()[at], kind="stable")
    at = at[order]
    column, passage, value = table.ravel()[at], at // _STEP, value.ravel()[at]
    start = np.flatnonzero(np.diff(column.astype(np.int32), prepend=-1))
    n = np.diff(start, append=len(column))
    # Frequent words one by one; of the others the first passage of each word at once, then the second, and so on.
    for i, k in zip(start[n > _FREQUENT].tolist(), n[n > _FREQUENT].tolist()):
        out[column[i]] += value[i : i + k] @ product[passage[i : i + k]]
    start, n = start[n <= _FREQUENT], n[n <= _FREQUENT]
    while len(start):
        out[column[start]] += value[start, None] * product[passage[start]]
        start, n = start[n > 1] + 1, n[n > 1] - 1


def latent_space(passages: DataFrame, weights: np.ndarray, *, dimensions: int = 64, seed: int = 0) -> np.ndarray:
    """An orthonormal basis (columns x dimensions) of the leading right singular vectors.

    ``passages`` are distinct passages, each with a weight.  First every passage is added, with a random
    sign, to one of three times as many sums as there are dimensions; the leading directions of these sums are close to
    those of the passages.  They are then multiplied by the whole TF-IDF matrix and its transpose.
    The driver holds one block of ``columns x 3 dimensions``.
    """
    sums = 3 * dimensions

    def sketch(out: np.ndarray, table: np.ndarray, value: np.ndarray) -> None:
        # Sum and sign follow from the passage, so that a repeated task gives the same.
        chosen = mix(table.view(np.uint64) + np.uint64(seed)) * np.arange(1, 8, 2, dtype=np.uint64)
        chosen = mix(chosen.sum(axis=1, dtype=np.uint64))
        sign = np.where(chosen >> np.uint64(63), np.float32(1), np.float32(-1))[:, None]
        place = (chosen >> np.uint64(20)) % np.uint64(sums)
        np.add.at(out.reshape(-1), (table.astype(np.int64) * sums + place.astype(np.int64)[:, None]).ravel(), (value * sign).ravel())

    def multiply(out: np.ndarray, table: np.ndarray, value: np.ndarray) -> None:
        product = np.zeros((len(table), dimensions), np.float32)
        for column, v in zip(table.T, value.T):
            product += v[:, None] * block[column]
        _add_transposed(out, table, value, product)

    start = _summed_over_tasks(passages, weights, sums, sketch)
    start = start @ np.linalg.eigh(start.T @ start)[1][:, -dimensions:]
    block = np.linalg.qr(start)[0].astype(np.float32)
    return np.linalg.qr(_summed_over_tasks(passages, weights, dimensions, multiply))[0].astype(np.float32)


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit of a large integer per word of ``a``."""
    at: dict[bytes, int] = {}
    for i, w in enumerate(a):
        at[w] = at.get(w, 0) | 1 << i
    row = (1 << len(a)) - 1
    full = row
    for w in b:
        match = row & at.get(w, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


class _Item(NamedTuple):
    id: int
    words: list[bytes]
    answer: set[bytes]


def _items(rows: list, weights: np.ndarray, has_answer: bool) -> list[_Item]:
    """Benchmark items with their answer: the given one, else the item's most telling words."""
    items = []
    for row in rows:
        words = _passage_words([(row["text"] or "").encode()])[0]
        if not words:
            continue
        answer = _passage_words([(row["answer"] or "").encode()])[0] if has_answer else []
        if not answer:
            telling = weights[(hash_words(words) % np.uint64(_COLUMNS)).astype(np.int64)]
            answer = [words[i] for i in np.argsort(-telling, kind="stable")[: max(1, len(words) // 4)]]
        items.append(_Item(row["item_id"], words, set(answer)))
    return items


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    least_cosine: float = 0.5,
    least_common: float = 0.6,
    least_answer: float = 0.5,
    dimensions: int = 64,
    items_at_once: int = 5_000,
) -> DataFrame:
    """(doc_id, item_id, cosine, common): each benchmark item (item_id, text, perhaps answer) that a document contains.

    ``common`` is the share of the item's words in the longest common subsequence with the
    document's passage, at least ``least_common``; at least ``least_answer`` of the answer's words
    occur there too.  Null and empty texts and items match nothing; repeated rows are reported once.
    The benchmark is compared ``items_at_once`` at a time, each time with every document.
    """
    spark = documents.sparkSession
    passages = stored(distinct_passages(documents))
    weights, n_passages = word_weights(passages, benchmark)
    n_items = max(1, benchmark.count())
    # The benchmark weighs as much as the documents, so that the space spans what is searched for.
    queries = distinct_passages(benchmark).withColumn("weight", F.lit(math.sqrt(max(1.0, n_passages / n_items))))
    weighted = passages.withColumn("weight", F.lit(1.0)).union(queries).coalesce(math.ceil((n_passages + 1) / _TASK_PASSAGES))
    basis = latent_space(weighted, weights, dimensions=dimensions)
    embedding = basis * weights[:, None]
    telling = np.linalg.norm(embedding, axis=1) > 1e-2
    columns = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    ordered = benchmark.select(*columns).dropDuplicates().orderBy("item_id")
    found = None
    for first in range(0, n_items, items_at_once):
        items = _items(ordered.offset(first).limit(items_at_once).collect(), weights, "answer" in columns)
        if items:
            leaks = documents.select("doc_id", "text").mapInArrow(
                _search(items, embedding, telling, least_cosine, least_common, least_answer),
                "doc_id long, item_id long, cosine double, common double",
            )
            found = leaks if found is None else found.union(leaks)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def _search(items: list[_Item], embedding: np.ndarray, telling: np.ndarray, least_cosine: float, least_common: float, least_answer: float):
    """A function for mapInArrow that yields the leaks in its documents."""
    queries = np.zeros((len(items), embedding.shape[1]), np.float32)
    for i, item in enumerate(items):
        queries[i] = embedding[(hash_words(item.words) % np.uint64(_COLUMNS)).astype(np.int64)].sum(axis=0)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, most_bytes=1 << 20):
                words = _passage_words(texts)
                s = _steps(words)
                if not len(s.start):
                    continue
                # Common words have next to no part in the space and are left out of the sums.
                kept = np.flatnonzero(telling[s.column])
                bounds = np.searchsorted(kept, s.start)
                sums = np.zeros((len(s.start), embedding.shape[1]), np.float32)
                n = np.diff(bounds, append=len(kept))
                for k in range(_STEP):
                    some = np.flatnonzero(n > k)
                    sums[some] += embedding[s.column[kept[bounds[some] + k]]]
                windows = sums.copy()
                windows[:-1] += sums[1:] * (s.text[1:] == s.text[:-1])[:, None]
                windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-6)
                cosine = windows @ queries.T
                first = np.searchsorted(s.text, np.arange(len(texts)))
                best: dict[tuple[int, int], tuple[float, float]] = {}
                found = np.nonzero(cosine >= least_cosine)
                for step, i in zip(*map(np.ndarray.tolist, found)):
                    doc, item = int(s.text[step]), items[i]
                    at, n = int(step - first[doc]) * _STEP, len(item.words)
                    passage = words[doc][max(0, at - n) : at + 2 * _STEP + n]
                    if len(item.answer.intersection(passage)) < least_answer * len(item.answer):
                        continue
                    common = common_subsequence(item.words, passage) / n
                    if common >= least_common:
                        best[doc, int(i)] = max(best.get((doc, int(i)), (0.0, 0.0)), (common, float(cosine[step, i])))
                if best:
                    ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                    out = [(int(ids[d]), items[i].id, c, share) for (d, i), (share, c) in best.items()]
                    yield pa.record_batch([pa.array(c) for c in zip(*out)], ["doc_id", "item_id", "cosine", "common"])

    return run
