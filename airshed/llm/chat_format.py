"""Chat formatting: conversations as one training string with a loss mask, and back again.

The template writes each message as ``[INST]role[/INST]text</s>``.  Adjacent turns of one role
become one message whose texts are divided by ``<s>``.  These four control strings are escaped
inside roles and texts, so the turns can be read back exactly from the formatted string.

Everything here is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_OPEN, ROLE_CLOSE, TEXT_JOIN, END = "[INST]", "[/INST]", "<s>", "</s>"
_CONTROLS = (ROLE_OPEN, ROLE_CLOSE, TEXT_JOIN, END)


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; backslashes themselves become ``\\e``."""
    out = F.replace(text, F.lit("\\"), F.lit("\\e"))
    for control in _CONTROLS:
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    out = text
    for control in _CONTROLS:
        out = F.replace(out, F.lit(control[0] + "\\" + control[1:]), F.lit(control))
    return F.replace(out, F.lit("\\e"), F.lit("\\"))


def format_conversations(turns: DataFrame, *, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then role, then text
    (nulls first), so ties and repeated rows have one defined order; each row is a turn.  Null
    roles and texts count as empty.  ``loss_spans`` holds (start, length) in code points, counted
    from 1, of each text of ``learn_role`` in ``formatted``.  Extra columns are ignored.
    """
    # One conversation must fit in a row, as its formatted string does.
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    clean = F.transform(
        "rows",
        lambda r: F.struct(
            escape(F.coalesce(r["role"], F.lit(""))).alias("role"), escape(F.coalesce(r["text"], F.lit(""))).alias("text")
        ),
    )
    learn = escape(F.lit(learn_role))
    # What stands before each text: the join mark within a message, else the end of the last
    # message and the head of the next.
    pieces = F.transform(
        "clean",
        lambda r, i: F.struct(
            F.when(i == 0, F.concat(F.lit(ROLE_OPEN), r["role"], F.lit(ROLE_CLOSE)))
            .when(F.get("clean", i - 1)["role"] == r["role"], F.lit(TEXT_JOIN))
            .otherwise(F.concat(F.lit(END + ROLE_OPEN), r["role"], F.lit(ROLE_CLOSE)))
            .alias("before"),
            r["text"].alias("text"),
            (r["role"] == learn).alias("learn"),
        ),
    )
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        begin, size = acc["at"] + F.length(p["before"]), F.length(p["text"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size).alias("at"), F.when(p["learn"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans")
        )

    return (
        ordered.select("conv_id", clean.alias("clean"))
        .select("conv_id", pieces.alias("pieces"))
        .select(
            "conv_id",
            F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END)).alias("formatted"),
            F.aggregate("pieces", start, step, lambda acc: acc["spans"]).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted string, as an array of structs (role, text)."""
    messages = F.filter(F.split(formatted, F.lit(r"\Q" + END + r"\E"), -1), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.substring_index(message, ROLE_CLOSE, 1)
        role = unescape(F.substr(head, F.lit(len(ROLE_OPEN) + 1)))
        body = F.substr(message, F.length(head) + len(ROLE_CLOSE) + 1)
        texts = F.split(body, F.lit(r"\Q" + TEXT_JOIN + r"\E"), -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, for checks against their source.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256 the text that a
    model learns from.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumns(
            {"turns": read_turns(F.col("formatted")), "loss_text": read_loss_text(F.col("formatted"), F.col("loss_spans"))}
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
