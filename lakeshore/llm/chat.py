"""Format conversations as training text with a loss mask, and read them back.

A conversation becomes ``<|im_start|>role\\ntext<|im_end|>\\n`` for each speaker in turn.
Neighbouring turns of one role share a block, with ``<|im_sep|>`` between their texts, so
the original turns can be read back. Every ``<|`` inside a text is written ``<\\|`` and
every backslash is doubled; no text can end a turn or open one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_table

OPEN, CLOSE, NEXT = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|(?<=<)\|)", r"\\$1")


def escaped_role(role: Column) -> Column:
    return F.regexp_replace(role, r"([\\\n]|(?<=<)\|)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Returns ``conv_id`` and ``segments``, an array of (text, trained). Joined in order, the
    segments' texts are the formatted conversation; ``trained`` marks those that count in
    the loss, which are exactly the texts of ``trained_role``. Turns are ordered by number,
    equal numbers by role and text; repeated rows stay. A null text or role is the empty
    string, null turn numbers come first, rows without a conv_id form one conversation,
    other columns are ignored. A conversation is one row of the result, so its turns meet
    in one task; that task's memory must hold the longest conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))

    def rendered(x: Column, i: Column) -> Column:
        role = x["role"]
        first = (i == 0) | (F.get("turns", i - 1)["role"] != role)
        last = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != role)
        parts = [(F.when(first, F.concat(F.lit(OPEN), escaped_role(role), F.lit("\n"))).otherwise(NEXT), F.lit(False)),
                 (escaped(x["text"]), role == trained_role),
                 (F.when(last, F.lit(CLOSE)).otherwise(""), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), trained.alias("trained")) for text, trained in parts))

    return collected.select("conv_id", F.flatten(F.transform("turns", rendered)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    head = r"(?s)\A<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*)\z"
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_extract(b, head, 2), r"<\|im_sep\|>"),
        lambda t: F.struct(unescaped(F.regexp_extract(b, head, 1)).alias("role"), unescaped(t).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what its formatted text reads back to, as counts and digests."""
    out = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    out = out.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                      F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
