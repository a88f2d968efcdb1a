"""The baseline against plain counting; the score against prediction by partial matching with a plain dictionary."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import language_model
from airshed.llm.language_model import PartialMatching, running_text, score_texts

SCHEMA = "doc_id long, text string, score long"


def _texts(n):
    draw = random.Random(3)
    words = ["river", "rivers", "bridge", "Bridges", "town", "towns", "the", "a", "über"]
    return [(i, " ".join(draw.choices(words, k=30)), 0) for i in range(n)]


def test_baseline_counts(spark):
    rows = [*_texts(40), (40, None, 0), (41, "", 0), (42, "unseen words\nriver", 0), (1, _texts(2)[1][1], 0)]
    held = {2, 42}
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("doc_id").isin(*held)).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(x for i, t, _ in rows if i not in held for x in tokens(t))
    total = sum(counts.values())
    texts = {i: t for i, t, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        words = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["train_tokens"], r["held_out"]) == (len(words), total, r["doc_id"] in held)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r["score"] < 0


def _plain_score(text, training, order=6):
    """log10 probability of a text, with the counts of every context in a dictionary."""
    seen = defaultdict(Counter)
    for t in training:
        t = b"\0" * order + t
        for i in range(order, len(t)):
            for k in range(order + 1):
                seen[t[i - k : i]][t[i]] += 1
    score = 0.0
    text = b"\0" * order + text
    for i in range(order, len(text)):
        out = set()
        for k in range(order, -1, -1):
            after = {s: n for s, n in seen[text[i - k : i]].items() if s not in out}
            if not after:
                continue
            total = sum(after.values()) + len(after)
            if text[i] in after:
                score += math.log10(after[text[i]] / total)
                break
            score += math.log10(len(after) / total)
            out |= after.keys()
        else:
            score -= math.log10(256)
    return score


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_scores_equal_plain_partial_matching(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "_PART_BYTES", 500)
    rows = [*_texts(30), (50, "the rivers bridged a town", 0), (51, "xqz É é", 0), (52, None, 0), (53, "The  river\n", 0), (54, "\0\0a\0", 0)]
    held = [3, 50, 51, 53]
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id").isin(held)).collect()
    training = [running_text((t or "").encode()) for i, t, _ in rows if i not in held]
    texts = {i: running_text((t or "").encode()) for i, t, _ in rows}
    assert {r["doc_id"]: r["score"] for r in found} == {i: pytest.approx(_plain_score(t, training), rel=1e-5) for i, t in texts.items()}


def test_chances_of_the_next_byte_sum_to_at_most_one():
    draw = random.Random(2)
    keys = np.array([draw.choice([97, 98]) << 8 | draw.choice([97, 98, 99]) for _ in range(50)], np.uint64)
    model = PartialMatching(language_model._trie(keys, np.ones(50), range(2)))
    for context in (97, 98, 120):
        chances = 10 ** model.score_windows(np.arange(256, dtype=np.uint64) + np.uint64(context << 8))
        assert 0.9 < chances.sum() <= 1 + 1e-6


def test_without_training_texts_or_rows(spark):
    rows = spark.createDataFrame([(1, "a b", 0)], SCHEMA)
    row = score_texts(rows, F.lit(True)).first()
    assert row["train_tokens"] == 0 and row["n_known"] == 0 and math.isfinite(row["score"])
    assert score_texts(rows.limit(0), F.lit(False)).count() == 0
