"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, at least twice as long as the period and at least
``min_length`` words, that can't be extended to either side.  Templates, counters and stuck generators leave them.

Words q apart are equal all along a run, so the text matches itself at lag q over at least
max(min_length - q, q) words.  That guaranteed overlap sets the length of the seeds: a first level of short
k-grams finds all lags under ``min_length``, and each next level has seeds twice as long, for lags up to twice
theirs.  Same-text occurrences of a seed are paired and extended along their diagonal, word by word, to where the
match ends.  A table with the furthest position covered at each lag skips pairs inside a stretch already extended.

A text with nothing repeated is done after the first level, and a seed with very many occurrences close together
takes part only with the outermost ones, so the pairs grow with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.words import mix, text_slices

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _repeated(grams: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grams that occur more than once with their positions, by gram and then position."""
    order = np.argsort(grams, kind="stable")
    grams, positions = grams[order], positions[order]
    same = grams[1:] == grams[:-1]
    several = np.zeros(len(grams), bool)
    several[1:] |= same
    several[:-1] |= same
    return grams[several], positions[several]


def _outermost(grams: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Which occurrences are among the first or last two of a chain with steps of at most half a gram.

    Grams that overlap by half or more continue one shorter period, found at an earlier level.  A longer
    period that runs through two such chains lines up their starts or ends, or changes over from the end of
    one to the start of the other.
    """
    head = np.ones(len(grams), bool)
    head[1:] = (grams[1:] != grams[:-1]) | (positions[1:] - positions[:-1] > size // 2)
    last = np.append(head[1:], True)[: len(grams)]
    keep = head | last
    keep[1:] |= head[:-1]
    keep[:-1] |= last[1:]
    return keep


def _pairs(grams: np.ndarray, positions: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, lag) of occurrences of one gram that lie ``least`` to ``most`` words apart.

    Above the first level, one of the two is an outermost one of its chain.
    """
    most = min(most, int(positions.max()))
    group = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    key = group * (2 * int(positions.max()) + 2) + positions
    one = np.arange(len(key)) if least == 1 else np.flatnonzero(_outermost(grams, positions, size))
    ranges = [(key[one] + least, key[one] + most)]
    if least > 1:
        ranges.append((key[one] - most, key[one] - least))
    found = []
    for low, high in ranges:
        first, end = np.searchsorted(key, low), np.searchsorted(key, high, side="right")
        n = np.maximum(end - first, 0)
        other = np.arange(int(n.sum())) + np.repeat(first - np.cumsum(n) + n, n)
        mine = np.repeat(one, n)
        same = group[mine] == group[other]
        mine, other = positions[mine[same]], positions[other[same]]
        found.append((np.minimum(mine, other), np.abs(other - mine)))
    return np.concatenate([p for p, _ in found]), np.concatenate([g for _, g in found])


def _match(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which every word equals the one ``lag`` later."""
    end, size = at, 32
    while True:
        equal = codes[end : end + size][: max(len(codes) - lag - end, 0)] == codes[end + lag : end + lag + size]
        if not equal.all():
            end += int(equal.argmin())
            break
        end += len(equal)
        if len(equal) < size:
            break
        size *= 2
    start, size = at, 32
    while start:
        low = max(start - size, 0)
        equal = codes[low:start] == codes[low + lag : start + lag]
        if not equal.all():
            start -= int(equal[::-1].argmin())
            break
        start, size = low, size * 2
    return start, end


def find_runs(codes: np.ndarray, text: np.ndarray, min_length: int = 12) -> np.ndarray:
    """(start, length, period) of all runs in texts given word by word, in order of start and period.

    ``codes`` numbers the words, equal ones alike, and ``text`` the texts, in ascending order.
    """
    # Between texts stands a code of its own, so that no match leaves its text.
    breaks = np.flatnonzero(np.diff(text)) + 1
    gaps = np.concatenate([breaks, np.full(1, len(codes))])
    place = np.arange(len(codes)) + np.searchsorted(breaks, np.arange(len(codes)), side="right")
    joined = np.insert(codes, gaps, -1 - np.arange(len(gaps)))
    size = (min_length + 1) // 2
    positions = place[: max(len(place) - size + 1, 0)]
    positions = positions[place[size - 1 :] - positions == size - 1]
    grams = np.zeros(len(positions), np.uint64)
    words = joined.astype(np.uint64) + np.uint64(1)
    of_text = np.searchsorted(gaps + np.arange(len(gaps)), positions).astype(np.uint64)
    for k in range(size):
        grams = mix(grams) + words[positions + k]
    grams = mix(mix(grams) + of_text)
    dense, known = np.zeros(len(joined), np.uint64), np.zeros(len(joined), bool)
    spans: dict[tuple[int, int], int] = {}
    least, most = 1, max(min_length - 1, 2 * size - 1)
    while True:
        grams, positions = _repeated(grams, positions)
        if not len(grams):
            break
        at, lag = _pairs(grams, positions, size, least, most)
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # Seeds that overlap on a diagonal belong to one stretch.
        new = np.ones(len(at), bool)
        new[1:] = (lag[1:] != lag[:-1]) | (at[1:] - at[:-1] > size)
        covered: dict[int, int] = {}
        for p, q in zip(at[new].tolist(), lag[new].tolist()):
            if covered.get(q, -1) > p:
                continue
            start, end = _match(joined, p, q)
            covered[q] = end
            length = end - start + q
            if length >= max(min_length, 2 * q):
                # Multiples of the smallest period match over the same stretch.
                spans[start, length] = min(q, spans.get((start, length), q))
        dense[positions], known[positions] = grams, True
        following = positions[positions + size < len(joined)]
        following = following[known[following + size]]
        grams = mix(mix(dense[following]) + dense[following + size])
        known[positions] = False
        positions, size = following, 2 * size
        least, most = most + 1, 2 * size - 1
    runs = np.array([(start, length, q) for (start, length), q in spans.items()], np.int64).reshape(-1, 3)
    runs[:, 0] -= np.searchsorted(gaps + np.arange(len(gaps)), runs[:, 0])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(documents: DataFrame, *, min_length: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``documents`` (doc_id, text).

    ``runs`` lists start (a word's number from 0), length and period of every run, by start and then period.
    ``collapsed`` is the text with one period left of each run, its words joined by single spaces.  A word is a
    run of characters other than space and the control characters 9 to 13, compared as it stands.

    Null, empty and blank texts have no runs and an empty collapsed text.  Repeated rows get equal results, and
    extra columns are ignored.  Memory follows the longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                split = [t.split() for t in texts]
                counts = np.fromiter(map(len, split), np.int64, len(split))
                ends = np.cumsum(counts)
                words = np.empty(int(counts.sum()), dtype=object)
                words[:] = [w for doc in split for w in doc]
                text = np.repeat(np.arange(len(split)), counts)
                runs = find_runs(pd.factorize(words)[0].astype(np.int64), text, min_length)
                of = text[runs[:, 0]]
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                dropped = np.cumsum(edges)[:-1] > 0
                collapsed = [b" ".join(doc) for doc in split]
                for i in np.unique(of).tolist():
                    end = int(ends[i])
                    collapsed[i] = b" ".join(words[end - int(counts[i]) : end][~dropped[end - int(counts[i]) : end]])
                runs[:, 0] -= (ends - counts)[of]
                offsets = np.searchsorted(of, np.arange(len(split) + 1)).astype(np.int32)
                values = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                yield pa.record_batch(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, runs {_RUNS}, collapsed string")
