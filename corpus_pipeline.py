"""From raw documents to a training mixture, in stages that each write a whole table.

Each stage takes (spark, docs, tables_dir) and returns documents with the columns of its input;
the last adds the number of the copy.  ``tables_dir`` also holds the labels and the benchmark.

The quality rules also remove boilerplate lines from the texts.  The next three stages join their verdicts
to the documents by doc_id, which identifies a document; repeated rows share their verdict.  Null and empty texts fail the quality rules.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontamination, mixing, ngram_join, quality_rules, toxicity
from airshed.llm.queries import TOXIC_FROM, toxicity_model
from airshed.llm.storage import shared_folder, stored

#: Rejected or repeated ids that are broadcast to the scan of the texts; more are joined by a shuffle.
_BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows with a null doc_id stay."""
    ids = stored(rejected.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "doc_id", "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines; n_chars follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = quality_rules.judge_quality(docs, carried=others).where("kept")
    columns = {c: F.col("carried").getField(c) for c in others} | {c: F.col(c) for c in ("doc_id", "text")}
    if "n_chars" in others:
        changed = F.when(F.col("boilerplate_words") > 0, F.length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return kept.select(*(columns[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    groups = ngram_join.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mixture: sources brought to their target weights, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = shared_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
