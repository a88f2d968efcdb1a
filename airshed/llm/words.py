"""Words and word windows of many texts at once, for functions that get Arrow batches.

A word is a run of characters other than space and the control characters 9 to 13, with A-Z
lower-cased.  On UTF-8 bytes that is what ``bytes.lower().split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def text_slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of about ``most_bytes`` of text; nulls come as empty texts.

    A longer text is a slice of its own, so memory follows the longest text and not the batch.
    """
    texts = batch.column(column).cast(pa.large_binary())
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start), [t or b"" for t in texts.slice(start, end - start).to_pylist()]
        start = end


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    array = np.empty(len(words), dtype=object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return (values ^ (values >> _SHIFT)) * _MIX


class Windows(NamedTuple):
    """Windows of all texts: the text's index, and a hash of the window's words."""

    text: np.ndarray
    hash: np.ndarray


def word_windows(words: list[list[bytes]], size: int) -> Windows:
    """Every run of ``size`` words; a text with fewer words has one window, one without none."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.append(hash_words([w for text in words for w in text]), np.zeros(size, np.uint64))
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), n)
    ends = np.cumsum(counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends - counts, n)
    last = ends[text]
    out = np.zeros(len(text), np.uint64)
    for k in range(size):
        out = mix(out) + np.where(start + k < last, hashes[start + k], np.uint64(0))
    return Windows(text, mix(out))


def distinct_windows(words: list[list[bytes]], size: int) -> Windows:
    """The set of windows of each text, in order of text and hash."""
    w = word_windows(words, size)
    order = np.lexsort((w.hash, w.text))
    text, hashes = w.text[order], w.hash[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return Windows(text[new], hashes[new])
