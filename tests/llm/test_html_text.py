"""Main text of made-up pages that the model hasn't learned from."""

import math
import random
from itertools import product

import pytest

from airshed.llm.html_text import ContentModel, extract_pages, main_text

ARTICLE = "<h1>Harvest ends early</h1><p>Farmers finished &amp; left the <b>fields</b> on Friday,\n said one of them.</p><p>Prices fell.</p>"
TEXT = "Harvest ends early\nFarmers finished & left the fields on Friday, said one of them.\nPrices fell."


def test_main_text_only():
    page = (
        "<!doctype html><html><head><title>T</title><style>p{}</style></head><body>"
        "<nav><a href='/'>Start</a> <a href='/x'>Farms</a></nav>"
        f"<article>{ARTICLE}<script>var a = '<p>no</p>';</script></article>"
        "<div class='comments'><p>I was there, and it rained all day long.</p></div>"
        "<footer>All rights reserved.</footer></body></html>"
    )
    assert main_text(page) == TEXT


def test_an_article_inside_a_form_and_a_formula():
    search = "<form class='search'><label>Search the site</label><input><button>Go</button></form>"
    page = f"<body><form method='post' id='page'>{search}<div class='content'>{ARTICLE}</div><footer>All rights reserved.</footer></form></body>"
    assert main_text(page) == TEXT
    formula = "<math><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow></math>"
    page = f"<body><article><h1>Sums</h1><p>For every number the sum {formula} is greater than the number itself.</p></article></body>"
    assert main_text(page) == "Sums\nFor every number the sum a+1 is greater than the number itself."


def test_marginals_equal_full_enumeration():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randint(2, 9)
        parents = [-1, *(draw.randrange(i) for i in range(1, n))]
        odds, bond = [draw.uniform(-2, 2) for _ in range(n)], draw.uniform(-1, 2)
        weights, agreeing = [0.0] * n, 0.0
        total = 0.0
        for main in product((0, 1), repeat=n - 1):
            main = (0, *main)
            same = sum(main[i] == main[p] for i, p in enumerate(parents) if p > 0)
            weight = math.exp(sum(o for o, m in zip(odds, main) if m) + bond * same)
            total += weight
            agreeing += weight * same
            weights = [w + weight * m for w, m in zip(weights, main)]
        chance, expected = ContentModel._pass(parents, odds, bond)
        assert chance[1:] == pytest.approx([w / total for w in weights[1:]])
        assert expected == pytest.approx(agreeing / total)


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "<article>" + ARTICLE, 1), (4, "u", "<<>></p></div>", 1), (5, "u", "<div>" * 3000 + "deep", 1)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text long")
    found = {r["page_id"]: r for r in extract_pages(pages).collect()}
    assert found[1]["text"] == found[2]["text"] == "" and found[1]["n_chars"] == 0
    assert found[3]["text"] == TEXT and found[3]["n_chars"] == len(TEXT)
    assert extract_pages(pages).count() == 6 and extract_pages(pages.limit(0)).count() == 0
