"""Format conversations as training text with Spark expressions only.

A conversation reads ``<|role|>assistant<|text|>...`` for each speaker, with ``<|next|>`` between
turns of the same speaker in a row and ``<|end|>`` after the last of them. Control strings inside
a text get a backslash after ``<``, so every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``<|`` can no longer occur; each such place gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: the formatted text in segments, each in or out of the loss.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn`` (null first), then role and text, so ties and repeated rows
    keep a fixed order and all stay. A null role or text is empty; rows without ``conv_id``
    form one conversation. ``formatted`` joins the segments; ``segments`` marks which of them
    the loss covers: exactly the texts of ``trained_role``. A conversation must fit in a row.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        same = lambda other: F.coalesce(F.get("turns", other)["role"] == t["role"], F.lit(False))
        head = F.when(same(i - 1), F.lit(NEXT)).otherwise(F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT)))
        tail = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escaped(t["text"]), t["role"] == trained_role), part(tail, F.lit(False)))

    rows = grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return rows.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    speakers = F.filter(F.split(formatted, r"<\|role\|>"), lambda _, i: i > 0)

    def turns(speaker: Column) -> Column:
        parts = F.split(speaker, r"<\|text\|>")
        texts = F.split(F.regexp_replace(parts[1], r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(speakers, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: turns, trained text and length, as digests."""
    rows = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
