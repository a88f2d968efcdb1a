"""The n-gram join against a comparison of all pairs."""

import random
import re

from airshed.llm.ngram_join import near_duplicates


def _expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and group[a] > group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
                elif group[a] < group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_same_components_as_all_pairs(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(30):
        base = draw.choices(vocabulary, k=draw.choice([5, 12, 60, 150]))
        texts.append(base)
        for _ in range(draw.randrange(5)):
            # Edits of varied number land on both sides of the threshold, and chains form.
            base = list(base)
            for _ in range(draw.randrange(4)):
                base[draw.randrange(len(base))] = draw.choice(vocabulary)
            texts.append(base)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    n = len(rows)
    # Exactly 80 of 100 shingles in common: the first links, one fewer doesn't.
    long = [f"x{i}" for i in range(94)]
    rows += [(n, " ".join(long)), (n + 1, " ".join(long[:76])), (n + 2, " ".join(long[:75]))]
    rows += [(n + 3, None), (n + 4, ""), (n + 5, " \t\n"), (n + 6, "One two"), (n + 7, "one\ttwo "), (n + 8, "É a"), (n + 9, "é a")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(7)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(frame).collect()}
    assert found == _expected(rows)


def test_large_groups_of_copies_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(i, text if i % 2 else f"{text} tail{i}") for i in range(400)] + [(1, text)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 401 and {r["component_id"] for r in found} == {0}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
