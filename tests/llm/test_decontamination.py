"""Benchmark items hidden in made-up documents are found; other documents are left alone."""

import random

import numpy as np

from airshed.llm.decontamination import _add_transposed, common_subsequence, distinct_passages, find_leaks, latent_space, word_weights


def _words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnoprstuv", k=6)) for _ in range(n)]


def test_exact_and_reworded_passages(spark):
    draw = random.Random(9)
    vocabulary = _words(draw, 3000)
    items = [(i, " ".join(draw.choices(vocabulary, k=25))) for i in range(40)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([30, 300, 2000])))) for i in range(200)]
    expected = set()
    for i in range(0, 200, 10):
        item, text = items[i // 10][1].split(), rows[i][1].split()
        if i % 20:  # reworded: every sixth word replaced
            item = [draw.choice(vocabulary) if k % 6 == 5 else w for k, w in enumerate(item)]
        at = draw.randrange(len(text))
        rows[i] = (i, " ".join([*text[:at], *item, *text[at:]]))
        expected.add((i, items[i // 10][0]))
    rows += [(200, None), (201, ""), rows[0]]
    documents = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, cosine double")
    found = find_leaks(documents, spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")).collect()
    assert len(found) == len(expected) and {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_common_subsequence():
    assert common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert common_subsequence(list("abc"), []) == 0


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "other words there")], "item_id long, text string")
    assert find_leaks(documents.limit(0), items).count() == 0
    assert find_leaks(documents, items.limit(0)).count() == 0


def test_passage_in_accented_capitals(spark):
    draw = random.Random(5)
    words = ["é" + w for w in _words(draw, 600)]
    item = " ".join(words[:25])
    rows = [(i, " ".join(draw.choices(words[25:], k=60))) for i in range(60)] + [(60, item.upper())]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(60, 1)]


def test_passage_in_a_large_share_of_documents(spark):
    draw = random.Random(7)
    vocabulary = _words(draw, 3000)
    items = [(i, " ".join(_words(draw, 25))) for i in range(3)]
    text = lambda n: draw.choices(vocabulary, k=n)
    rows = [(i, " ".join(text(100))) for i in range(300)]
    # Item 0 is pasted into texts of their own, item 1 stands in copies of one text.
    rows += [(300 + i, " ".join([*text(draw.randrange(60)), items[0][1], *text(40)])) for i in range(300)]
    rows += [(600 + i, " ".join([*rows[0][1].split()[:37], items[1][1]])) for i in range(300)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(300 + i, i // 300) for i in range(600)}


def test_latent_space_spans_every_passage_of_a_text(spark):
    words = _words(random.Random(3), 60 * 16)
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:160]))], "doc_id long, text string")
    passages = distinct_passages(documents)
    weights, n = word_weights(passages, documents.limit(0))
    basis = latent_space(passages.selectExpr("*", "1D as weight"), weights)
    assert n == 60
    # 60 passages without a common word fit into 64 dimensions, so none of their words is missing.
    assert np.count_nonzero(np.linalg.norm(basis, axis=1) > 0.1) > 0.98 * len(set(words))


def test_transposed_product_of_rare_and_frequent_words():
    draw = np.random.default_rng(2)
    table = draw.integers(0, 300, (500, 16)).astype(np.uint16)
    table[:, 0] = 7
    value, product = draw.random((500, 16), np.float32) * (draw.random((500, 16)) < 0.5), draw.random((500, 3), np.float32)
    expected = np.zeros((1 << 16, 3))
    np.add.at(expected, table, value[:, :, None] * product[:, None, :])
    out = np.zeros((1 << 16, 3), np.float32)
    _add_transposed(out, table, value.astype(np.float32), product)
    assert np.allclose(out, expected, rtol=1e-4)
