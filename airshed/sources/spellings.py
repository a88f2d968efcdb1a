"""One spelling for each state in all tables.

State names are stored as they were typed: with spaces around them, in other capitals.  A join on the stored text
silently loses the rows of every variant, so the spelling that most rows use replaces the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.sources.ingest import blank

#: Spellings that are sent to every task that rewrites a table; more are joined by a shuffle.
_SENT_SPELLINGS = 100_000


def state_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, stored_state, official_state, row_count) for every state text in ``tables``.

    Texts that differ only in case or in spaces around them name one state.  Its official spelling is the trimmed
    one on most rows of all tables, or of equally frequent ones the smallest text.  Null and blank states are
    left out.  After one map-side count per table, all further work is on distinct texts.
    """
    counts = None
    for name, table in tables.items():
        each = table.where(~blank("state")).groupBy(F.col("state").alias("stored_state")).agg(F.count("*").alias("row_count"))
        each = each.select(F.lit(name).alias("table_name"), "*")
        counts = each if counts is None else counts.unionByName(each)
    spelling = F.trim("stored_state")
    rows = counts.withColumn("spelling", spelling).withColumn("state_key", F.lower(spelling))
    uses = F.sum("row_count").over(Window.partitionBy("state_key", "spelling"))
    best = F.min(F.struct(-F.col("uses"), "spelling")).over(Window.partitionBy("state_key"))
    official = rows.withColumn("uses", uses).withColumn("official_state", best["spelling"])
    return official.select("table_name", "stored_state", "official_state", "row_count")


def conform_states(table: DataFrame, spellings: DataFrame) -> DataFrame:
    """``table`` with the official spelling of each state; rows and all other columns stay as they are."""
    names = spellings.select(F.col("stored_state").alias("state"), "official_state").distinct()
    names = F.broadcast(names) if names.count() <= _SENT_SPELLINGS else names
    named = table.join(names, "state", "left").withColumn("state", F.coalesce("official_state", "state"))
    return named.select(table.columns)


def write_conformed(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write all ``tables`` with official state names, and the spellings, below the new ``folder``; return the spellings.

    Each table is ``<folder>/<name>.parquet``, so the jobs can read the folder in place of the original one.
    """
    path = f"{folder}/state_spellings.parquet"
    state_spellings(tables).write.parquet(path)
    spellings = next(iter(tables.values())).sparkSession.read.parquet(path)
    for name, table in tables.items():
        conform_states(table, spellings).write.parquet(f"{folder}/{name}.parquet")
    return spellings
