"""URL filters: host-and-path rules, and exact list membership from a cascade of Bloom filters.

A Bloom filter alone answers "maybe listed".  A cascade makes the answer exact for a known
universe of keys: level 1 encodes the listed keys; level 2 encodes the unlisted keys that level 1
wrongly accepts; level 3 the listed keys that level 2 wrongly accepts; and so on until a level
accepts nothing wrongly.  A key's verdict is the parity of the first level that rejects it.
Each level is a bit array that Spark computes and hands to the scan as a scalar value, so the
documents themselves are filtered without a join or a shuffle.

Everything here is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules for ``judge_urls``: (action, host and path prefix).
DEFAULT_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

#: Words that mark a host as unwanted when they stand alone between dots and hyphens.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam", "viagra", "xxx")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BITS_PER_KEY = 12
_HASHES = 4


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for a null URL or one without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, action) of the longest rule that fits, or null.

    A rule such as ``example.com/de/`` fits the host and all its subdomains where the path
    starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"))).otherwise(found)
    return found


def unwanted_hosts(hosts: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """The keys of ``hosts`` (column ``key``) that contain one of ``words`` as a word of its own."""
    return hosts.where(F.col("key").rlike(r"(^|[.-])(" + "|".join(words) + r")([.-]|$)"))


def _positions(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * _HASHES + i)), F.lit(n_bits)) for i in range(_HASHES)]


def _accepts(bits: Column, key: Column, level: int, n_bits: int) -> Column:
    """Whether all of the key's bits are set in the array of 64-bit words."""
    tests = [
        F.getbit(F.get(bits, F.floor(p / 64).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1
        for p in _positions(key, level, n_bits)
    ]
    return reduce(Column.__and__, tests)


def _bit_array(keys: DataFrame, level: int, n_bits: int) -> DataFrame:
    """One row with ``bits``: the Bloom filter of ``keys`` as an array of 64-bit words."""
    spark = keys.sparkSession
    words = (
        keys.select(F.explode(F.array(*_positions(F.col("key"), level, n_bits))).alias("p"))
        .groupBy(F.floor(F.col("p") / 64).cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(pmod(p, 64) as int)))").alias("bits"))
    )
    every_word = spark.range(0, n_bits // 64, 1, 1).select(F.col("id").cast("int").alias("word"))
    filled = every_word.join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    return filled.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda s: s["bits"]).alias("bits"))


class BloomCascade:
    """Exact membership of a list for every key of a universe.

    Build with :meth:`build`; apply with :meth:`contains`.  Keys outside the universe may be
    judged either way.  Null keys are never listed.
    """

    def __init__(self, levels: list[tuple[DataFrame, int]]):
        self.levels = levels

    @classmethod
    def build(cls, universe: DataFrame, listed: DataFrame, *, max_bytes: int = 64 << 20) -> BloomCascade | None:
        """Encode ``listed`` against ``universe`` (both with a string column ``key``).

        Returns None if the first level would need over ``max_bytes``; the caller then joins.
        """
        listed = listed.select("key").distinct()
        inside, outside = listed, universe.select("key").distinct().join(listed, "key", "left_anti")
        levels: list[tuple[DataFrame, int]] = []
        while True:
            n = inside.count()
            if n == 0:
                return cls(levels)
            n_bits = 64 * (1 + n * _BITS_PER_KEY // 64)
            if n_bits // 8 > max_bytes:
                return None
            level = len(levels)
            bits = _bit_array(inside, level, n_bits).checkpoint()
            levels.append((bits, n_bits))
            wrong = outside.where(_accepts(bits.scalar(), F.col("key"), level, n_bits))
            inside, outside = wrong.checkpoint(), inside

    def contains(self, key: Column) -> Column:
        """True where ``key`` is on the list."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            bits, n_bits = self.levels[level]
            verdict = F.when(_accepts(bits.scalar(), key, level, n_bits), verdict).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(verdict, F.lit(False)) & key.isNotNull()


def judge_urls(
    pages: DataFrame,
    *,
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    listed: DataFrame | None = None,
    url_col: str = "url",
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """``pages`` with host, path, rule, verdict and ``listed``, one row per input row.

    The longest fitting rule decides; where none fits, hosts in ``listed`` (a column ``key``; by
    default the hosts of the pages that contain an unwanted word) are blocked and others allowed.
    A null URL or one without ``://`` has an empty host and path, fits no rule and is allowed.
    Columns of the input with one of the five names are replaced.
    """
    url = F.col(f"`{url_col}`")
    hosts = pages.select(url_host(url).alias("key")).distinct()
    listed = unwanted_hosts(hosts) if listed is None else listed
    cascade = BloomCascade.build(hosts, listed, max_bytes=max_bytes)
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    if cascade is None:
        keys = listed.select(F.col("key").alias("host")).distinct().withColumn("listed", F.lit(True))
        judged = judged.drop("listed").join(keys, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    else:
        judged = judged.withColumn("listed", cascade.contains(F.col("host")))
    match = matching_rule(F.col("host"), F.col("path"), rules)
    fallback = F.when(F.col("listed"), "block").otherwise("allow")
    named = {"host": F.col("host"), "path": F.col("path"), "rule": match["rule"], "verdict": F.coalesce(match["action"], fallback), "listed": F.col("listed")}
    return judged.select(*(F.col(f"`{c}`") for c in pages.columns if c not in named), *(v.alias(k) for k, v in named.items()))
