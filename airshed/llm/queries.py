"""The operators of this package applied to whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    chat_format,
    decontamination,
    filter_audit,
    html_text,
    language_model,
    mixing,
    ngram_join,
    periodic_runs,
    quality_rules,
    vector_search,
    warc,
)
from airshed.llm import url_filters as urls
from airshed.llm.storage import shared_folder

#: Documents with at least this probability of being toxic count as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(of: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page's URL: the longest fitting rule's, else by the list of unwanted hosts."""
    return urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from each formatted conversation."""
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 5-word shingles, Jaccard similarity of 0.8 or more."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a model of six sevenths of them, and a unigram baseline."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"), _fold(7, 2))


def warc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to compressed archives and read back, with its digest and its stored copy."""
    folder = shared_folder(spark)
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated or thinned out so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, whether it is worth keeping, and its text without boilerplate lines."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, at each place of every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def run_digests(documents: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, its longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
