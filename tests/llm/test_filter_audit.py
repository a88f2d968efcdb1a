"""The audit of filters against applying them one after another."""

import random
import re
from itertools import permutations

import pytest

from airshed.llm import filter_audit
from airshed.llm.filter_audit import audit_filters

DOCUMENTS = "doc_id long, text string, lang string, fails int"


def _fails(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any(other < doc_id and (t or "") == text for other, t, *_ in rows),
    }
    return {name for name, failed in conditions.items() if failed}


def _by_hand(rows, labels):
    docs = [(lang or "", _fails(i, text or "", rows), labels.get(i, (0, 0))) for i, text, lang, _ in rows]
    out = {}
    for part in {lang for lang, *_ in docs}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(fails, label) for lang, fails, label in docs if lang == part]
            earlier = set()
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                own = [fails for lang, fails, _ in docs if lang == part and name in fails]
                removals[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(bool(f & earlier) for f in own), sum(f == {name} for f in own),
                    sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone),
                ]
                earlier.add(name)
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removals[order[step - 1]])
    return out


@pytest.mark.parametrize(("shard_bytes", "part_words"), [(2_000, 100), (1 << 20, 1 << 20)])
def test_every_order(spark, monkeypatch, shard_bytes, part_words):
    monkeypatch.setattr(filter_audit, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(filter_audit, "_PART_WORDS", part_words)
    draw = random.Random(7)
    words = [f"{a}{b}" for a in "abcdefghÉ" for b in "ijklmnopqrstuvwxyz🙂"]
    rows = []
    for i in range(150):
        text = [*draw.choices(words, k=draw.choice([20, 99, 100, 130]))] if draw.random() < 0.5 else draw.sample(words, 110)
        text += draw.choice([[], [], ["#1"], ["X" * 60]])
        rows.append((i, draw.choice(" \n\t").join(text), draw.choice(["en", "de", None, ""]), None))
    rows += [(200 + i, rows[i % 5][1], "en", None) for i in range(40)]
    rows += [(300, None, "en", None), (301, "", "de", None), (302, " \n", None, None), (5, rows[5][1], rows[5][2], None)]
    labels = {i: (draw.randrange(2), draw.randrange(2)) for i in range(0, 240, 2)}
    marked = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(spark.createDataFrame(rows, DOCUMENTS).repartition(3), marked).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == _by_hand(rows, labels)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), none).count() == 0
