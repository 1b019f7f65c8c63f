"""Render conversations as training text, with Spark expressions only.

A block of one or more turns of the same role looks like this::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Only the template may contain ``<|``.  Inside roles and texts ``<|`` becomes
``<\\|``, and one more backslash is added wherever backslashes stand between
``<`` and ``|`` already, so reading a text back removes exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``segments`` is an array of ``(text, loss)``: the texts in order
    make up the formatted conversation, and ``loss`` marks those a model is
    trained on, which are exactly the texts of ``trained_role``.

    Turns are ordered by turn number (null first), then role and text, so
    repeated turn numbers have a fixed order; repeated rows are all kept.
    Adjacent turns of one role share a block.  A null role or text counts as
    empty.  Rows with a null ``conv_id`` form one conversation.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(item: Column, at: Column) -> Column:
        role = F.col("turns.role")
        opens = (at == 0) | (F.get(role, at - 1) != item["role"])
        closes = (at == F.size("turns") - 1) | (F.get(role, at + 1) != item["role"])
        header = F.concat(F.lit(START), F.replace(escape(item["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.when(opens, header).otherwise(SEPARATOR), F.lit(False)),
            segment(escape(item["text"]), item["role"] == trained_role),
            segment(F.when(closes, f"{END}\n").otherwise(""), F.lit(False)))

    return ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.col(f"{segments}.text"), "")


def trained_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Read the original turns back from formatted text: an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, "\n", 2)
        role = unescape(F.replace(parts[0], F.lit(NEWLINE), F.lit("\n")))
        texts = F.split(F.split(parts[1], r"<\|im_end\|>")[0], r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say, read back from them.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text and
    newline of each turn; ``loss_chars`` and ``loss_sha256`` of the text under
    the loss mask; ``formatted_chars``.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.select("conv_id", formatted_text().alias("whole"), trained_text().alias("trained"))
        .withColumn("turns", parse_turns(F.col("whole")))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                F.char_length("trained").cast("long").alias("loss_chars"),
                F.sha2("trained", 256).alias("loss_sha256"),
                F.char_length("whole").cast("long").alias("formatted_chars")))
