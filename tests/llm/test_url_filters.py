"""Host and path extraction, rules, and exact membership from the Bloom cascade."""

from pyspark.sql import functions as F

from airshed.llm.url_filters import BloomCascade, judge_urls


def _judge(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r["page_id"]: r for r in judge_urls(pages, **options).collect()}


def test_hosts_paths_and_longest_rule(spark):
    cases = [
        ("http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("https://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"),
        ("https://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("x://b.org/fr/?://c.net/", "b.org", "/fr/", "org/fr/", "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?a=/", "example.net", "", None, "allow"),
        ("http:///path", "", "/path", None, "allow"),
        ("no scheme.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a\nb.org/fr/\nx", "a\nb.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://best.casino.org/", "best.casino.org", "/", None, "block"),
    ]
    found = _judge(spark, [c[0] for c in cases])
    for i, (_, *expected) in enumerate(cases):
        assert [found[i][c] for c in ("host", "path", "rule", "verdict")] == expected


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = universe.where("substr(key, 5) % 3 = 0")
    cascade = BloomCascade.build(universe, listed)
    assert len(cascade.levels) > 1
    wrong = universe.where(cascade.contains(F.col("key")) != (F.expr("substr(key, 5) % 3 = 0")))
    assert wrong.count() == 0


def test_a_list_too_large_for_a_filter_is_joined(spark):
    urls = [f"http://h{i}.org/" for i in range(50)] + [None]
    listed = spark.createDataFrame([(f"h{i}.org",) for i in range(0, 50, 2)], "key string")
    small, joined = (_judge(spark, urls, listed=listed, max_bytes=b) for b in (1 << 20, 0))
    assert {k: v["verdict"] for k, v in small.items()} == {k: v["verdict"] for k, v in joined.items()}
    assert [small[i]["listed"] for i in (0, 1, 50)] == [True, False, False]


def test_empty_tables_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "mine", 7)] * 2, "page_id long, url string, host string, other long")
    assert judge_urls(pages.limit(0)).count() == 0
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 and rows[0]["host"] == "a.org" and rows[0]["other"] == 7
