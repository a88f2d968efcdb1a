"""Quality rules: text statistics, and lines that recur across a host's documents.

Menus, cookie notices and licence lines recur in many documents of one host.  Each normalised
line is hashed and the distinct documents that contain it are counted per host; lines above a
limit are boilerplate and removed.  A document whose words are mostly boilerplate is rejected.

Copies of one text are not independent evidence: every line of a page that was crawled a
thousand times recurs a thousand times.  Equal texts therefore count once.  So do edited copies: the documents
that hold lines above the limit are grouped into near duplicates, and these lines are counted again with one
document per group.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence, Set
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.llm.ngram_join import near_duplicates
from airshed.llm.storage import stored
from airshed.llm.words import hash_words, text_slices, word_windows

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_DIGITS = re.compile(rb"[0-9]+")
#: Boilerplate lines that are sent to the scan of the texts; more are joined to the documents by a shuffle.
_SENT_LINES = 1_000_000
#: Documents whose ids are broadcast to the scan of the texts; more are joined by a shuffle.
_BROADCAST_IDS = 1_000_000

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_NAMES = STATISTICS.replace(" long", "").split(", ")


def _statistics(texts: list[bytes], words: list[list[bytes]], lines: list[list[bytes]]) -> dict[str, np.ndarray]:

    def count(values: Iterable[int]) -> np.ndarray:
        return np.fromiter(values, np.int64, len(texts))

    n_words = count(map(len, words))
    with_word = [[x for x in doc if x.strip(_SPACES)] for doc in lines]
    windows = word_windows([w if len(w) > 2 else [] for w in words], 3)
    # A window that occurs twice in a text marks its three words.
    order = np.lexsort((windows.hash, windows.text))
    text, hashes = windows.text[order], windows.hash[order]
    same = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
    twice = np.zeros(len(text), bool)
    twice[1:] |= same
    twice[:-1] |= same
    per_text = np.where(n_words > 2, n_words - 2, 0)
    starts = np.cumsum(n_words) - n_words
    at = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + np.repeat(starts, per_text)
    at = at[order][twice]
    marked = np.zeros(int(n_words.sum()) + 1, np.int64)
    for k in range(3):
        marked[at + k] = 1
    total = np.concatenate([[0], np.cumsum(marked)])
    return {
        "n_words": n_words,
        "word_chars": count(len(t.translate(None, _SPACES + _CONTINUATION)) for t in texts),
        "n_symbols": count(len(t.translate(None, _NOT_SYMBOLS)) for t in texts),
        "n_dup_lines": count(len(x) - len(set(x)) for x in with_word),
        "n_repeat_words": total[starts + n_words] - total[starts],
    }


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id with the columns of ``STATISTICS``, one row per input row; null texts count as empty.

    word_chars counts code points in words; n_symbols characters of ``#*$%&|<>``; n_dup_lines
    lines with a word that equal an earlier line; n_repeat_words words inside three-word windows
    that occur at least twice in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield pa.record_batch([rows.column("doc_id"), *_measured(texts).values()], ["doc_id", *_NAMES])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, " + STATISTICS)


def _measured(texts: list[bytes]) -> dict[str, pa.Array]:
    found = _statistics(texts, [t.split() for t in texts], [t.split(b"\n") for t in texts])
    return {name: pa.array(found[name]) for name in _NAMES}


def _normalised(text: bytes) -> list[list[bytes]]:
    """The words of each line in lower case, with every number as 0."""
    return [_DIGITS.sub(b"0", x).split() for x in text.lower().split(b"\n")]


def _remove_lines(texts: list[bytes], boilerplate: list[Set[int]]) -> dict[int, tuple[bytes, int]]:
    """Each text that has lines whose hash is in its set: what is left of it, and the number of words removed."""
    some = [i for i, lines in enumerate(boilerplate) if lines]
    split = [_normalised(texts[i]) for i in some]
    hashes = iter(hash_words([b" ".join(x) for lines in split for x in lines]).view(np.int64).tolist())
    out = {}
    for i, lines in zip(some, split):
        gone = [h in boilerplate[i] for h in islice(hashes, len(lines))]
        if any(gone):
            left = b"\n".join(x for x, g in zip(texts[i].split(b"\n"), gone) if not g)
            out[i] = left, sum(len(x) for x, g in zip(lines, gone) if g)
    return out


def _measure_and_clean(documents: DataFrame, of_host: dict[str, Set[int]] | None) -> DataFrame:
    """``documents`` with the columns of ``STATISTICS`` and boilerplate_words, and ``text`` without boilerplate lines.

    The column ``boilerplate`` has the host's name, to be looked up in ``of_host``, or else the lines' hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                columns = dict(zip(rows.schema.names, rows.columns)) | _measured(texts)
                known = columns.pop("boilerplate").to_pylist()
                found = _remove_lines(texts, [set(k or ()) if of_host is None else of_host.get(k, frozenset()) for k in known])
                words = np.zeros(len(texts), np.int64)
                if found:
                    cleaned = columns["text"].cast(pa.large_binary()).to_pylist()
                    for i, (left, n) in found.items():
                        cleaned[i], words[i] = left, n
                    columns["text"] = pa.array(cleaned, pa.large_binary()).cast(rows.schema.field("text").type)
                columns["boilerplate_words"] = pa.array(words)
                yield pa.record_batch(list(columns.values()), list(columns))

    schema = StructType([f for f in documents.schema if f.name != "boilerplate"])
    for name in (*_NAMES, "boilerplate_words"):
        schema = schema.add(name, "long")
    return documents.mapInArrow(run, schema)


def _host(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def _lines(documents: DataFrame, host: str) -> DataFrame:
    """(doc_id, host, line, print): the hashes of each distinct normalised line of a document and of its whole normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                lines = [list({b" ".join(x) for x in _normalised(t) if x}) for t in texts]
                whole = hash_words([b"\n".join(b" ".join(x) for x in _normalised(t) if x) for t in texts])
                doc = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lines), np.int64, len(lines)))
                known = [rows.column(c).take(pa.array(doc)) for c in ("doc_id", "host")]
                line = hash_words([x for doc_lines in lines for x in doc_lines])
                yield pa.record_batch([*known, pa.array(line.view(np.int64)), pa.array(whole[doc].view(np.int64))], ["doc_id", "host", "line", "print"])

    named = documents.select("doc_id", "text", _host(host).alias("host"))
    return named.mapInArrow(run, "doc_id long, host string, line long, print long")


def _count_documents(lines: DataFrame, document: str, *keys: str) -> DataFrame:
    """``keys`` and their number of different values of ``document``."""
    # Distinct rows first, so that a line in very many documents is summed up task by task.
    return lines.select(*keys, document).distinct().groupBy(*keys).agg(F.count("*").alias("documents"))


def frequent_lines(documents: DataFrame, *, host: str = "source", min_documents: int = 30, max_share: float = 0.002) -> DataFrame:
    """(host, line): hashes of the normalised lines that more than ``min_documents`` different documents of a host have.

    They must also be more than ``max_share`` of the host's different texts.  Near duplicates (five-word
    shingles, a similarity of 0.8 or more) count as one document.
    """
    lines = _lines(documents, host)
    sizes = _count_documents(lines, "print", "host").withColumnRenamed("documents", "of_documents")
    above = (F.col("documents") > min_documents) & (F.col("documents") > max_share * F.col("of_documents"))
    # Counting edited copies apart only ever finds more lines, so the others need no second look.
    likely = stored(_count_documents(lines, "print", "host", "line").join(sizes, "host").where(above).drop("documents"))
    few = likely.count() <= _SENT_LINES
    held = stored(lines.select("doc_id", "host", "line").join(F.broadcast(likely) if few else likely, ["host", "line"]))
    ids = stored(held.select("doc_id").distinct())
    texts = documents.select("doc_id", "text")
    # The join reads the texts several times: filtering each scan costs less than a copy, as long as no shuffle is needed.
    few = ids.count() <= _BROADCAST_IDS
    groups = near_duplicates(texts.join(F.broadcast(ids), "doc_id", "left_semi") if few else stored(texts.join(ids, "doc_id", "left_semi")))
    grouped = held.join(groups.select("doc_id", "component_id").distinct(), "doc_id")
    return stored(_count_documents(grouped, "component_id", "host", "line", "of_documents").where(above).select("host", "line"))


def judge_quality(
    documents: DataFrame,
    *,
    host: str = "source",
    base_failed: Column | None = None,
    min_documents: int = 30,
    max_share: float = 0.002,
    min_own_words: float = 0.3,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Statistics, verdict (base_failed, kept) and cleaned text for each row of ``documents`` (doc_id, text, ``host``).

    A line is boilerplate when it is one of the ``frequent_lines`` of its host.  A document is kept unless ``base_failed`` (by default:
    under 50 words, or over half of its words inside repeated three-word windows) or fewer than
    ``min_own_words`` of its words stand outside boilerplate.  Null hosts are one host.  Null and
    empty texts have no words and fail.  Repeated rows get equal verdicts.

    ``text`` comes back without its boilerplate lines; the statistics and the verdict are those of the
    whole text.  Columns named in ``carried`` come back as they are in a struct column ``carried``; others are ignored.
    """
    # In a struct, so that no name can clash.
    kept_columns = [F.struct(*(F.col(f"`{c}`") for c in carried)).alias("carried")] if carried else []
    if base_failed is None:
        base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    frequent = frequent_lines(documents, host=host, min_documents=min_documents, max_share=max_share)
    if frequent.count() <= _SENT_LINES:
        of_host: dict[str, set[int]] | None = {}
        for name, line in frequent.toPandas().itertuples(index=False):
            of_host.setdefault(name, set()).add(line)
        rows = documents.select("doc_id", "text", *kept_columns, _host(host).alias("boilerplate"))
    else:
        of_host = None
        removed = _lines(documents, host).join(frequent, ["host", "line"]).groupBy("doc_id").agg(F.collect_set("line").alias("boilerplate"))
        rows = documents.select("doc_id", "text", *kept_columns).join(removed, "doc_id", "left")
    judged = _measure_and_clean(rows, of_host)
    own = F.col("n_words") - F.col("boilerplate_words")
    kept = ~base_failed & (own >= min_own_words * F.col("n_words"))
    return judged.select("doc_id", *_NAMES, base_failed.alias("base_failed"), kept.alias("kept"), "boilerplate_words", "text", *(["carried"] if carried else []))
