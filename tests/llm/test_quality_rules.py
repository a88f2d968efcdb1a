"""Text statistics against plain counting, and lines that recur across a host's documents."""

import random
import re
from collections import Counter

import pytest

from airshed.llm import quality_rules
from airshed.llm.quality_rules import frequent_lines, judge_quality, text_statistics
from airshed.llm.words import hash_words

WORD = r"[^\x20\x09-\x0D]+"


def _expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["a", "A", "b", "É", "#", " ", "\n", "\t", "|x", "🙂", "\x85"], k=draw.randrange(80))) for _ in range(200)]
    rows = list(enumerate([*texts, None, "", "\n\n", "a b a b a b"]))
    found = text_statistics(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: _expected(t) for i, t in rows}


def test_depleted_documents_are_rejected(spark):
    draw = random.Random(2)
    fresh = lambda n: " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))
    menu = [fresh(30) for _ in range(3)]
    rows = [(i, "\n".join([*menu, fresh(200)]), "a") for i in range(300)]
    rows += [(500 + i, "\n".join([*menu, fresh(5)]), "a") for i in range(5)]
    # The same lines are no boilerplate on another host, nor in copies of one document.
    rows += [(600, "\n".join(menu), "b"), (601, fresh(60), None), (602, None, None)]
    copied = fresh(80)
    rows += [(700 + i, copied, "c") for i in range(60)]
    found = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(found) == len(rows)
    assert {i for i, kept in found.items() if not kept} == {*range(500, 505), 602}


@pytest.mark.parametrize("sent", [1000, 0])
def test_boilerplate_lines_are_removed(spark, monkeypatch, sent):
    monkeypatch.setattr(quality_rules, "_SENT_LINES", sent)
    draw = random.Random(6)
    fresh = lambda n: " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))
    own = {i: (fresh(60), "Ünd " + fresh(60)) for i in range(100)}
    rows = [(i, f"{a}\n\nAccept  {i} Cookies\n{b}", "a", i) for i, (a, b) in own.items()]
    rows += [(200, f"{fresh(60)}\naccept 7 cookies", "b", 200), (201, None, "a", 201)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, extra long"), carried=["extra"]).collect()
    texts = {i: f"{a}\n\n{b}" for i, (a, b) in own.items()} | {200: rows[100][1], 201: None}
    assert {r["doc_id"]: r["text"] for r in found} == texts
    assert all(r["carried"]["extra"] == r["doc_id"] for r in found)


def test_frequent_lines_by_counting(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]
    lines = [" ".join(draw.sample(words, 6)) for _ in range(12)]
    rows = []
    for i in range(160):
        text = [x.title() for x in lines if draw.random() < 0.3] + [" ".join(draw.sample(words, 60))]
        rows.append((i, "\n".join(text), draw.choice(["a", "b", None])))
    # Copies of one document, some with a word changed, are one document.
    page = " ".join(draw.sample(words, 300))
    rows += [(200 + i, f"{page}\nonly here" if i % 2 else f"{page} {i}x\nonly here", "a") for i in range(40)]
    found = frequent_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_documents=15)
    expected = Counter((host or "", x.lower()) for _, text, host in rows[:160] for x in text.split("\n"))
    hashes = {int(h): x for h, x in zip(hash_words([x.encode() for x in lines]).view("int64"), lines)}
    assert {(r["host"], hashes[r["line"]]) for r in found.collect()} == {k for k, n in expected.items() if n > 15}


def test_documents_that_share_most_of_their_text_are_rejected(spark):
    draw = random.Random(9)
    fresh = lambda n: " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))
    menu = fresh(300)
    rows = spark.createDataFrame([(i, f"{menu}\n{fresh(100)}", "a") for i in range(60)], "doc_id long, text string, source string")
    assert judge_quality(rows).where("kept").count() == 0


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
