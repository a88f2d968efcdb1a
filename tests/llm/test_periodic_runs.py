"""Periodic runs against a search of every lag, on texts that repeat themselves in awkward ways."""

import random

import numpy as np
import pytest

from airshed.llm.periodic_runs import find_runs, periodic_runs


def _every_run(words, min_length):
    """(start, length, period) of all runs, from a scan of the text at each lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            end = i
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - i + lag >= max(min_length, 2 * lag):
                found.setdefault((i, end - i + lag), lag)
            i = max(end, i) + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def _fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def _texts(draw, number):
    yield from ([], [0] * 150, _fibonacci(180), [i.bit_count() % 2 for i in range(200)])
    for _ in range(number):
        letters = draw.randint(1, 4)
        if draw.random() < 0.3:
            yield [draw.randrange(letters) for _ in range(draw.randrange(150))]
            continue
        # Blocks that are periodic themselves, repeated, with copies of earlier stretches between them.
        text = []
        while len(text) < 120:
            short = [draw.randrange(letters) for _ in range(draw.randint(1, 6))]
            text += (short * 40)[: draw.randint(1, 50)] * draw.randint(1, 3)
            text += text[-draw.randint(1, len(text)) :] if draw.random() < 0.5 else []
        yield text


@pytest.mark.parametrize("min_length", [12, 5, 2])
def test_all_runs_are_found(min_length):
    texts = list(_texts(random.Random(min_length), 400))
    starts = np.cumsum([0, *map(len, texts)])
    found = find_runs(np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), list(map(len, texts))), min_length)
    expected = [(start + first, length, lag) for first, text in zip(starts.tolist(), texts) for start, length, lag in _every_run(text, min_length)]
    assert [tuple(r) for r in found.tolist()] == expected


def test_collapsed_texts(spark):
    long = " ".join(f"w{i}" for i in range(120_000))
    rows = [
        (1, "x a b\nc a b c  a b c a b c a y", 1),
        (2, None, 1),
        (3, " \n ", 1),
        (4, "A a " * 5, 1),
        (4, "A a " * 5, 1),
        (5, f"{long} {long}", 1),
        (None, "no no no", 1),
    ]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in sorted(found, key=lambda r: r["doc_id"] or 0)] == [
        (None, [], "no no no"),
        (1, [(1, 13, 3)], "x a b c y"),
        (2, [], ""),
        (3, [], ""),
        (4, [], "A a A a A a A a A a"),
        (4, [], "A a A a A a A a A a"),
        (5, [(0, 240_000, 120_000)], long),
    ]


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
