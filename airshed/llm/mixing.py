"""Mixing sources to target weights by Poisson replication.

A source that should supply more of the mixture than it has is repeated, one that should supply less
is thinned out.  Each document is copied a Poisson-distributed number of times, whose mean is its
source's repetition rate.  The number comes from inverting the distribution at a hash of the
document and a seed: it needs no state, and a rerun or a retried task copies the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored

#: Sources whose rates are broadcast to the scan of the texts.
_BROADCAST_SOURCES = 1_000_000


def _uniform(*values: Column) -> Column:
    """A number in (0, 1) from a hash of ``values``."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12).cast("double") + 0.5) / float(1 << 52)


def poisson_count(mean: Column, uniform: Column) -> Column:
    """The smallest k whose cumulative Poisson probability reaches ``uniform``, for a mean of up to 16."""
    # Beyond 80 the probability is under 1e-26, below what a double resolves next to 1.
    start = F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        more = F.struct((acc["k"] + 1).alias("k"), p.alias("p"), (acc["sum"] + p).alias("sum"))
        return F.when(acc["sum"] >= uniform, acc).otherwise(more)

    found = F.aggregate(F.sequence(F.lit(1), F.lit(80)), start, step, lambda acc: acc["k"])
    return F.when(F.exp(-mean) >= uniform, 0).otherwise(found)


def repetitions(mean: Column, *key: Column) -> Column:
    """A Poisson-distributed number with any ``mean``, the same for equal values of ``key``.

    A sum of Poisson numbers is one too, so a mean above 16 is split into equal parts with a hash each.
    """
    parts = F.greatest(F.lit(1), F.ceil(mean / 16).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + poisson_count(mean / parts, _uniform(*key, part)))


def repetition_rates(
    documents: DataFrame, *, source: str = "source", weights: Mapping[str, float] | None = None, temperature: float = 0.5, size: float = 1.0
) -> DataFrame:
    """(source, rate): how often each source's documents should occur in the mixture.

    Shares are measured in characters.  ``weights`` gives target shares by source name, and sources
    not named get none.  Without it, targets follow each source's own size to the power ``temperature``,
    which lifts small sources.  ``size`` is the mixture's size relative to the input.
    """
    sizes = documents.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(F.length("text")).cast("double").alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(temperature))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        wanted = F.coalesce(F.create_map(*pairs)[F.col("source")] if pairs else F.lit(0.0), F.lit(0.0))
    targets = sizes.where("chars > 0").withColumn("wanted", wanted)
    totals = targets.agg(F.sum("wanted").alias("all_wanted"), F.sum("chars").alias("all_chars"))
    return targets.crossJoin(F.broadcast(totals)).select(
        "source", (F.lit(size) * F.col("wanted") / F.col("all_wanted") * F.col("all_chars") / F.col("chars")).alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The mixture, in a random order: all columns of ``documents``, and ``copy`` (from 1) per repeat.

    See :func:`repetition_rates` for the targets.  Null sources are one source.  Documents of a
    source without text, or without a target, are left out.  Repeated rows are each copied alike.
    Rows are shuffled over all partitions and within them by hash, so any run of output rows is
    a fair sample.  An input column named ``copy`` is replaced.
    """
    rates = repetition_rates(documents, source=source, weights=weights, temperature=temperature, size=size)
    rates = stored(rates.select(F.col("source").alias("__source"), F.col("rate").alias("__rate")))
    # With their size known, the rates go to the texts; too many are joined by a shuffle, whose large sources adaptive execution splits.
    rates = F.broadcast(rates) if rates.count() <= _BROADCAST_SOURCES else rates
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "copy"]
    rated = documents.join(rates, F.col(f"`{source}`").eqNullSafe(F.col("__source")))
    copies = rated.select(*columns, repetitions(F.col("__rate"), F.col(f"`{key}`"), F.lit(seed)).alias("__n"))
    order = F.xxhash64(F.col(f"`{key}`"), "copy", F.lit(seed + 1))
    return (
        copies.where("__n > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
        .drop("__n")
        .repartition(F.col(f"`{key}`"), F.col("copy"), F.lit(seed))
        .sortWithinPartitions(order)
    )


def expected_copies(rate: float, k: int) -> float:
    """Probability that a document of a source with this rate is copied ``k`` times."""
    return math.exp(-rate) * rate**k / math.factorial(k)
