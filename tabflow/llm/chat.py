"""Formatting conversations for training, proved by reading them back.

A formatted conversation follows the grammar ``([INST] role [/INST] text </s>)*`` without
the spaces. Its parser is deterministic. A conversation is first written as it is; when
the parser does not give back the same turns, because a text holds one of the control
strings, the conflicting strings are escaped by a backslash after their first character,
after which the parser always does. Turns of role ``assistant`` are under the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: The first character of a control string, and what follows it.
_HEAD, _TAIL = r"(<|\[)", r"(/s>|/?INST\])"


def escape(text: Column) -> Column:
    """Add one backslash inside every control string, escaped ones included."""
    return F.regexp_replace(text, rf"{_HEAD}(\\*){_TAIL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, rf"{_HEAD}\\(\\*){_TAIL}", r"$1$2$3")


def render(turns: Column, escaped: bool) -> Column:
    """Write an array of (role, text) by the grammar."""
    keep = escape if escaped else (lambda c: c)
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), keep(t["role"]), F.lit(CLOSE), keep(t["text"]), F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """Read an array of (role, text) back from a formatted conversation."""
    parts = F.split(formatted, r"</s>")
    turns = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    body = lambda part: F.instr(part, CLOSE)
    return F.transform(turns, lambda p: F.struct(
        unescape(F.substring(p, F.lit(len(OPEN) + 1), body(p) - 1 - len(OPEN))).alias("role"),
        unescape(F.substring(p, body(p) + len(CLOSE), F.length(p))).alias("text")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with the ``formatted`` text of its turns, in order of ``turn``.

    Null roles and texts are empty; equal turn numbers are ordered by role, then text;
    repeated rows stay repeated; rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    told = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_all"))
    told = told.select("conv_id", F.transform("_all", lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("_turns"))
    plain = told.withColumn("_plain", render(F.col("_turns"), False))
    same = parse(F.col("_plain")) == F.col("_turns")
    return plain.select("conv_id", F.when(same, F.col("_plain"))
                        .otherwise(render(F.col("_turns"), True)).alias("formatted"))


def loss_text(turns: Column, trained_role: str = "assistant") -> Column:
    """All text under the loss mask: the texts of the trained role, nothing between them."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == trained_role),
                                    lambda t: t["text"]), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from what the parser reads in them."""
    read = formatted.withColumn("_turns", parse(F.col("formatted")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = read.withColumn("_loss", loss_text(F.col("_turns")))
    return loss.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
