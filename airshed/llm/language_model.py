"""Scoring texts by prediction by partial matching (PPM).

A byte is predicted from the bytes before it, longest known context first.  A byte that was never seen after a
context costs an escape to the next shorter one, where the symbols already ruled out are excluded.  Contexts
reach over the spaces between words, and every context of the training texts counts.

What a byte costs depends on nothing but itself and the ``_ORDER`` bytes before it.  Texts are scored in
blocks, and each block asks for the cost of its distinct windows of that many bytes.  The windows are dealt over
tasks by the last bytes of their context, so that a task holds the whole part of the trie that its windows
need; only the contexts of up to two bytes, at most 256**3 numbers, go to every task.  The trie is never in one place.

How often the corpus has a word, for the unigram baseline, is asked and answered in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored
from airshed.llm.words import hash_words, mix, text_slices

#: Bytes before the predicted one; a context, its symbol and a flag fit in one 64-bit number.
_ORDER = 6
#: Longest context that every task knows.
_SHARED_ORDER = 2
_BLOCK_BYTES = 6 << 20
#: Text per task that answers questions, on average.
_PART_BYTES = 8 << 20
#: The end of a text, as a word that no text can contain.
END = b"\n"
_BYTE = np.uint64(256)
_WORDS, _WINDOWS = 0, 1


def running_text(text: bytes) -> bytes:
    """The text's words in lower case with single spaces, and its end."""
    return b" ".join(text.lower().split()) + END


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text: the last _ORDER + 1 bytes as a number, and the text's index.

    Before a text stand zeros.
    """
    data = np.frombuffer(b"".join(b"\0" * _ORDER + t for t in texts), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    key, width = data.astype(np.uint64), 1
    while width <= _ORDER:
        # Two windows that follow or overlap each other make a longer one.
        step = min(width, _ORDER + 1 - width)
        key = (key[:-step] << np.uint64(8 * step)) | (key[step:] & np.uint64(256**step - 1))
        width += step
    inside = np.ones(len(data), bool)
    starts = np.cumsum(size + _ORDER) - size - _ORDER
    for k in range(_ORDER):
        inside[starts + k] = False
    return key[inside[_ORDER:]], np.repeat(np.arange(len(texts)), size)


def _packed(values: np.ndarray) -> bytes:
    """The values' bytes, all first ones before all second ones, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(dtype).ravel()


class _Level(NamedTuple):
    """Contexts of one order.  Both kinds of keys are sorted; costs are in log10."""

    entries: np.ndarray  # context and symbol
    count: np.ndarray  # log10 of the entry's count
    alone: np.ndarray  # the entry's cost where no longer context is known
    contexts: np.ndarray
    escape: np.ndarray
    next_total: np.ndarray  # log10 of the next shorter context's count and symbols, without this one's symbols
    next_escape: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class PartialMatching:
    """The trie; built from (context and symbol, count) per order, from order 0 upwards."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[_Level] = []
        below: tuple[np.ndarray, ...] = ()
        for entries, counts in tables:
            order = np.argsort(entries)
            entries, counts = entries[order], counts[order].astype(np.float64)
            context = entries // _BYTE
            contexts, start = np.unique(context, return_index=True)
            n = np.add.reduceat(counts, start) if len(start) else np.zeros(0)
            kinds = np.diff(start, append=len(entries)).astype(np.float64)
            rest, rest_kinds = np.ones(len(contexts)), np.zeros(len(contexts))
            if below:
                lower, lower_counts, lower_contexts, lower_n, lower_kinds = below
                span = _BYTE ** np.uint64(len(self.levels))
                at, _ = _find(lower, entries % span)
                parent, _ = _find(lower_contexts, contexts % (span // _BYTE))
                rest = lower_n[parent] - np.add.reduceat(lower_counts[at], start)
                rest_kinds = lower_kinds[parent] - kinds
            with np.errstate(divide="ignore", invalid="ignore"):
                costs = (
                    np.log10(n + kinds),
                    np.log10(kinds / (n + kinds)),
                    np.log10(np.maximum(rest + rest_kinds, 1)),
                    np.where(rest_kinds > 0, np.log10(rest_kinds / (rest + rest_kinds)), 0.0),
                )
            total, escape, next_total, next_escape = (c.astype(np.float32) for c in costs)
            count = np.log10(counts).astype(np.float32)
            alone = count - np.repeat(total, kinds.astype(np.int64))
            self.levels.append(_Level(entries, count, alone, contexts, escape, next_total, next_escape))
            below = (entries, counts, contexts, n, kinds)

    def score_windows(self, key: np.ndarray) -> np.ndarray:
        """log10 of the probability of each window's last byte after the others."""
        cost = np.zeros(len(key))
        left = np.arange(len(key))
        # Total and escape at the next order, where a longer context is known.
        ruled_out = np.full((2, len(key)), np.nan)
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            wanted = key[left] % _BYTE ** np.uint64(k + 1)
            entry, found = _find(level.entries, wanted)
            longer = ruled_out[:, left]
            first = np.isnan(longer[0])
            hit = entry[found]
            cost[left[found]] += np.where(first[found], level.alone[hit], level.count[hit] - longer[0, found])
            left, wanted, longer, first = left[~found], wanted[~found], longer[:, ~found], first[~found]
            at, known = _find(level.contexts, wanted // _BYTE)
            at, seen = at[known], left[known]
            cost[seen] += np.where(first[known], level.escape[at], longer[1, known])
            ruled_out[:, left] = np.nan
            ruled_out[:, seen] = level.next_total[at], level.next_escape[at]
        cost[left] -= math.log10(256)
        return cost


def _trie(key: np.ndarray, n: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """(context and symbol, count) per order from windows and their counts."""
    tables = []
    for order in orders:
        entries, at = np.unique(key % _BYTE ** np.uint64(order + 1), return_inverse=True)
        tables.append((entries, np.bincount(at, n, len(entries))))
    return tables


def _distinct(key: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows in ascending order, and how often each occurs where ``learned`` is true."""
    flagged = np.sort(key * np.uint64(2) + learned)
    first = np.flatnonzero(np.append(True, flagged[1:] >> np.uint64(1) != flagged[:-1] >> np.uint64(1))[: len(flagged)])
    counts = np.add.reduceat(flagged & np.uint64(1), first) if len(first) else np.zeros(0, np.uint64)
    return flagged[first] >> np.uint64(1), counts.astype(np.uint32)


def _texts(compressed: bytes) -> list[bytes]:
    """The running texts of a block."""
    return zstandard.decompress(compressed).splitlines(keepends=True)


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per block of compressed running texts, with the windows of up to _SHARED_ORDER + 1 bytes in what is learned from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for found, texts in text_slices(batch, most_bytes=_BLOCK_BYTES):
                running = [running_text(t) for t in texts]
                held = found.column("held_out").to_pylist()
                key, _ = _windows([t for t, out in zip(running, held) if not out])
                short, n = np.unique((key & np.uint64(256 ** (_SHARED_ORDER + 1) - 1)).astype(np.uint32), return_counts=True)
                yield pa.record_batch(
                    [
                        pa.array([block]),
                        pa.array([found.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([held], pa.list_(pa.bool_())),
                        pa.array([zstandard.compress(b"".join(running), 1)]),
                        pa.array([sum(len(t.split()) + 1 for t, out in zip(running, held) if not out)]),
                        pa.array([short.astype(np.int64)]),
                        pa.array([n]),
                    ],
                    ["block", "doc_id", "held_out", "texts", "tokens", "short", "n"],
                )
                block += 1

    schema = "block long, doc_id array<bigint>, held_out array<boolean>, texts binary, tokens long, short array<bigint>, n array<bigint>"
    return rows.mapInArrow(run, schema)


def _block_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word and end of every text its text and its number, and the hashes of what the numbers stand for, in order."""
    split = [[*t.split(), END] for t in texts]
    text = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
    tokens = np.empty(len(text), dtype=object)
    tokens[:] = [w for words in split for w in words]
    codes, words = pd.factorize(tokens)
    hashes = hash_words(words)
    order = np.argsort(hashes, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    return text, place[codes], hashes[order]


def _parts(values: np.ndarray, parts: int) -> np.ndarray:
    """Deal hashes over ``parts`` ranges."""
    return ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _window_parts(key: np.ndarray, parts: int) -> np.ndarray:
    """Windows that share the last _SHARED_ORDER + 1 bytes of their context go together."""
    return _parts(mix(mix(key // _BYTE % _BYTE ** np.uint64(_SHARED_ORDER + 1) + np.uint64(1))), parts)


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents``.

    The model learns from the rows where ``held_out`` is false.  Tokens are the words, A-Z lower-cased,
    and one end per text; null texts are empty.  n_known counts tokens that occur in training.
    base_score sums log10((count + 1) / (all tokens + different tokens + 1)); score is the model's log10
    probability of the text, byte by byte with its end.  The baseline gives every unseen word the same small value,
    however many there are, so it isn't a probability and can be the higher one.
    Repeated rows are scored alike.  Extra columns are ignored.
    """
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    blocks = stored(_blocks(rows))
    short = blocks.select(F.explode(F.arrays_zip("short", "n")).alias("at")).groupBy("at.short").agg(F.sum("at.n").alias("n")).toPandas()
    shared = _trie(short["short"].to_numpy(np.int64).view(np.uint64), short["n"].to_numpy(np.int64), range(_SHARED_ORDER + 1))
    parts = 1 + int(short["n"].sum()) // _PART_BYTES

    def ask(kind: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    block, held, texts = (batch.column(c)[i].as_py() for c in ("block", "held_out", "texts"))
                    texts = _texts(texts)
                    learned = ~np.array(held, bool)
                    if kind == _WORDS:
                        text, codes, asked = _block_words(texts)
                        n = np.bincount(codes, learned[text], len(asked)).astype(np.uint32)
                        part = _parts(asked, parts)
                    else:
                        key, text = _windows(texts)
                        asked, n = _distinct(key, learned[text])
                        part = _window_parts(asked, parts)
                    order = np.argsort(part, kind="stable")
                    cut = np.flatnonzero(np.diff(part[order], prepend=-1))
                    spans = [order[i:j] for i, j in zip(cut, [*cut[1:], len(order)])]
                    columns = [pa.array(np.full(len(cut), block)), pa.array(part[order][cut])]
                    columns.append(pa.array([_packed(np.diff(asked[at], prepend=np.uint64(0))) for at in spans], pa.binary()))
                    columns.append(pa.array([_packed(n[at]) for at in spans], pa.binary()))
                    yield pa.record_batch(columns, ["block", "part", "asked", "n"])

        return run

    def answer(kind: int) -> Callable[[pa.Table], pa.Table]:
        def run(table: pa.Table) -> pa.Table:
            asked = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in table["asked"].to_pylist()]
            n = np.concatenate([_unpacked(x, np.uint32) for x in table["n"].to_pylist()])
            codes, found = pd.factorize(np.concatenate(asked))
            values = np.bincount(codes, n, len(found))
            kinds = np.count_nonzero(values)
            if kind == _WINDOWS:
                seen = values > 0
                trie = _trie(found[seen], values[seen], range(_SHARED_ORDER + 1, _ORDER + 1))
                values = PartialMatching([*shared, *trie]).score_windows(found).astype(np.float32)
            replies = np.split(values[codes], np.cumsum([len(x) for x in asked])[:-1])
            packed = pa.array([_packed(r) for r in replies], pa.binary())
            return pa.table({"block": table["block"], "part": table["part"], "reply": packed, "kinds": np.where(np.arange(len(asked)) == 0, kinds, 0)})

        return run

    def answers(kind: int) -> DataFrame:
        questions = blocks.select("block", "held_out", "texts").mapInArrow(ask(kind), "block long, part long, asked binary, n binary")
        replied = questions.groupBy("part").applyInArrow(answer(kind), "block long, part long, reply binary, kinds long")
        return replied.withColumn("kind", F.lit(kind))

    words = stored(answers(_WORDS))
    kinds = words.agg(F.sum("kinds")).first()[0] or 0
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _texts(block["texts"][0].as_py())
        rows = sorted(zip(*(replies[c].to_pylist() for c in ("kind", "part", "reply"))))

        def replied(kind: int, dtype: type) -> np.ndarray:
            return np.concatenate([_unpacked(reply, dtype) for of, _, reply in rows if of == kind])

        token_of, codes, _ = _block_words(texts)
        count = replied(_WORDS, np.float64)[codes]
        base = np.log10((count + 1) / (tokens + kinds + 1))
        key, text = _windows(texts)
        codes, found = pd.factorize(key)
        cost = np.empty(len(found), np.float32)
        order = np.argsort(found)
        cost[order[np.argsort(_window_parts(found[order], parts), kind="stable")]] = replied(_WINDOWS, np.float32)
        return pa.table(
            {
                "doc_id": block["doc_id"].combine_chunks().flatten(),
                "held_out": block["held_out"].combine_chunks().flatten(),
                "n_tokens": np.bincount(token_of, minlength=len(texts)),
                "n_known": np.bincount(token_of, count > 0, len(texts)).astype(np.int64),
                "train_tokens": np.full(len(texts), tokens),
                "base_score": np.bincount(token_of, base, len(texts)),
                "score": np.bincount(text, cost[codes], len(texts)),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = blocks.select("block", "doc_id", "held_out", "texts")
    replies = words.union(answers(_WINDOWS)).select("block", "kind", "part", "reply")
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)
