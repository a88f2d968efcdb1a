"""How filters interact: what each removes in every order, and what only it would remove.

Two of the filters look at a document's words.  They come from a sparse matrix of documents by words:

1. Shards of about equal size are counted into compressed sparse rows over the shard's own list of words.
2. The lists are in the order of the words' hashes and dealt over tasks by ranges of them.  Each task merges its part of them and numbers the words,
   which gives a dictionary of the whole corpus that no task ever holds.
3. The numbers go back to the shards that asked for them and replace their own ones.

A row's sum is the document's number of words, and its number of nonzero entries that of distinct words.
Documents are then counted by the set of filters that they fail, and every order is worked out from these counts.

Numbers travel as packed arrays and word lists as texts with single spaces, which words can't contain.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored
from airshed.llm.words import hash_words, text_slices

#: Text in a shard of the matrix, in bytes; a longer text is a shard of its own.
_SHARD_BYTES = 1 << 20
#: Words that one task numbers, on average, counting each once for every shard that has it.
_PART_WORDS = 500_000
_CONTINUATION = bytes(range(0x80, 0xC0))
_NOT_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#$%&*|"))

#: Columns of a shard: per document its id, part, characters, A-Z, symbols of ``#$%&*|`` and a hash of its text; then the matrix.
SHARD = (
    "shard long, doc_id array<bigint>, part array<string>, chars array<bigint>, capitals array<bigint>, symbols array<bigint>, "
    "print array<binary>, indptr binary, columns binary, counts binary"
)
_PER_DOCUMENT = ("doc_id", "part", "chars", "capitals", "symbols", "print")


def _objects(values: list[bytes]) -> np.ndarray:
    array = np.empty(len(values), dtype=object)
    array[:] = values
    return array


def _one_row(values: np.ndarray | pa.Array | list[bytes]) -> pa.Array:
    """A column with all of ``values`` as the list of its only row."""
    items = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def _count_words(documents: DataFrame, part: str) -> DataFrame:
    """The shards with ``columns`` that number the shard's own ``words``, which are ``n``, in 16 bits if these suffice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in text_slices(batch, most_bytes=_SHARD_BYTES):
                split = [t.split() for t in texts]
                codes, words = pd.factorize(_objects([w for doc in split for w in doc]))
                row = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
                by_hash = np.argsort(hash_words(words))
                place = np.empty(len(words), np.int64)
                place[by_hash] = np.arange(len(words))
                codes, width = place[codes], max(len(words), 1)
                entries, counts = np.unique(row * width + codes, return_counts=True)
                indptr = np.searchsorted(entries, np.arange(len(split) + 1) * width)
                measures = [
                    np.fromiter((len(t.translate(None, others)) for t in texts), np.int64, len(texts))
                    for others in (_CONTINUATION, _NOT_CAPITALS, _NOT_SYMBOLS)
                ]
                small = np.uint16 if width <= 1 << 16 else np.int32
                matrix = [a.astype(t).tobytes() for a, t in ((indptr, np.int32), (entries % width, small), (counts, np.int32))]
                yield pa.record_batch(
                    [
                        pa.array([shard]),
                        _one_row(rows.column("doc_id")),
                        _one_row(rows.column("part")),
                        *map(_one_row, measures),
                        _one_row([blake2b(t, digest_size=16).digest() for t in texts]),
                        *(pa.array([a]) for a in (*matrix, b" ".join(words[by_hash]), len(words))),
                    ],
                    names,
                )
                shard += 1

    schema = SHARD + ", words binary, n long"
    names = [c.split()[0] for c in schema.split(", ")]
    named = F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part")
    return documents.select("doc_id", named, "text").mapInArrow(run, schema)


def word_matrix(documents: DataFrame, part: str = "lang") -> DataFrame:
    """The matrix of ``documents`` (doc_id, text, ``part``) by words, in shards with the columns of ``SHARD``.

    Row i of a shard has entries ``indptr[i]`` to ``indptr[i + 1]`` (int32) of ``columns`` (int64, a number for
    every different word of the corpus) and ``counts`` (int32).  Words are runs of characters other than
    space and the control characters 9 to 13, compared as they stand.  Null texts count as empty.
    """
    shards = stored(_count_words(documents, part))
    tasks = max(1, math.ceil((shards.agg(F.sum("n")).first()[0] or 0) / _PART_WORDS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, listed in zip(batch.column("shard").to_pylist(), batch.column("words").to_pylist()):
                words = _objects(listed.split())
                part = ((hash_words(words) >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int32)
                cut = np.flatnonzero(np.diff(part, prepend=-1))
                lists = [b" ".join(words[i:j]) for i, j in zip(cut, [*cut[1:], len(words)])]
                columns = [pa.array(part[cut]), pa.array(np.full(len(cut), shard)), pa.array(lists, pa.binary())]
                yield pa.record_batch(columns, ["part", "shard", "words"])

    def number(table: pa.Table) -> pa.Table:
        lists = [listed.split() for listed in table["words"].to_pylist()]
        # In order of the words, so that a task that is run again gives the same numbers.
        codes, _ = pd.factorize(_objects([w for words in lists for w in words]), sort=True)
        ids = np.split(codes.astype(np.int32), np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"part": table["part"], "shard": table["shard"], "ids": pa.array([i.tobytes() for i in ids], pa.binary())})

    def encode(shard: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        lists = [np.frombuffer(ids, np.int32).astype(np.int64) for ids in answers["ids"].to_pylist()]
        numbers = np.concatenate([np.zeros(0, np.int64), *((part << 32) + ids for part, ids in zip(answers["part"].to_pylist(), lists))])
        small = np.uint16 if len(numbers) <= 1 << 16 else np.int32
        columns = [numbers[np.frombuffer(c, small)].tobytes() for c in shard["columns"].to_pylist()]
        return shard.set_column(shard.schema.get_field_index("columns"), "columns", pa.array(columns, pa.binary()))

    asked = shards.select("shard", "words").mapInArrow(ask, "part int, shard long, words binary")
    answers = asked.groupBy("part").applyInArrow(number, "part int, shard long, ids binary")
    return shards.drop("words", "n").groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(encode, SHARD)


def document_measures(matrix: DataFrame) -> DataFrame:
    """(doc_id, part, chars, capitals, symbols, print, n_words, n_distinct) for each row of the matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                indptr, counts = (np.frombuffer(batch.column(c)[i].as_py(), np.int32) for c in ("indptr", "counts"))
                total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[indptr]
                known = [batch.column(c)[i].values for c in _PER_DOCUMENT]
                yield pa.record_batch([*known, pa.array(np.diff(total)), pa.array(np.diff(indptr).astype(np.int64))], names)

    schema = "doc_id long, part string, chars long, capitals long, symbols long, print binary, n_words long, n_distinct long"
    names = [c.split()[0] for c in schema.split(", ")]
    return matrix.mapInArrow(run, schema)


def default_filters() -> dict[str, Column]:
    """Failure conditions over the columns of ``document_measures`` and ``repeats``, by name.

    A: under 100 words; B: under 80 % of the words distinct; C: over 10 % of the characters in A-Z; D: any of
    ``#$%&*|``; E: the same text as a document with a smaller id.
    """
    return {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("capitals") > 10 * F.col("chars"),
        "D": F.col("symbols") > 0,
        "E": F.col("repeats"),
    }


def _orders(names: list[str]) -> Column:
    """Every step of every order: the order, the step, its filter's bit and the bits of those before it."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "bit": bits[name], "before": sum(bits[x] for x in order[:i])}
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    return F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>"))


def audit_filters(documents: DataFrame, labels: DataFrame, *, part: str = "lang", filters: dict[str, Column] | None = None) -> DataFrame:
    """What each filter does at each place of each order, for each value of the column ``part``.

    ``documents`` has doc_id, text and ``part``; ``labels`` has doc_id, quality and toxic (0 or 1).  One row per
    part, filter_order and step, with counts of documents: kept after this step; removed here; redundant, which
    this filter would remove had an earlier one not; unique_fails, which fail this filter only; good_lost and
    toxic_lost, the removed ones with quality 1 and toxic 1; shapley, those that this filter removes summed over
    all orders.

    Null parts count as empty texts.  Each row of ``documents`` is a document, repeated ones too; of repeated
    rows, none has a smaller id than the others.  A row without id can't repeat another and has no labels.  Of several
    labels for an id, the greatest holds.  No documents give no rows.
    """
    filters = default_filters() if filters is None else filters
    measures = stored(document_measures(word_matrix(documents, part)))
    copied = measures.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))

    def true(column: Column) -> Column:
        return F.coalesce(column, F.lit(False))

    bits = [F.when(true(failed), 1 << i).otherwise(0) for i, failed in enumerate(filters.values())]
    fails = (
        measures.join(copied, "print", "left")
        .join(marks, "doc_id", "left")
        .withColumn("repeats", F.col("doc_id") > F.col("first"))
        .select("part", sum(bits, F.lit(0)).alias("fails"), true(F.col("good")).alias("good"), true(F.col("toxic")).alias("toxic"))
        .groupBy("part", "fails", "good", "toxic")
        .count()
    )

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    bit, before, failed = F.col("at.bit"), F.col("at.before"), F.col("fails")
    reached, failing = failed.bitwiseAND(before) == 0, failed.bitwiseAND(bit) != 0
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.lit(math.factorial(len(filters))) / F.bit_count("fails")
    return (
        fails.select("*", _orders(list(filters)).alias("at"))
        .groupBy("part", "at.filter_order", "at.step")
        .agg(
            count(reached & ~failing).alias("kept"),
            count(reached & failing).alias("removed"),
            count(~reached & failing).alias("redundant"),
            count(failed == bit).alias("unique_fails"),
            count(reached & failing & F.col("good")).alias("good_lost"),
            count(reached & failing & F.col("toxic")).alias("toxic_lost"),
            F.sum(F.when(failing, F.round(F.col("count") * share)).otherwise(0)).cast("long").alias("shapley"),
        )
    )
