"""Conversations as training text, with Spark expressions only.

A conversation's turns are collected and sorted, neighbours of one role are merged
into one block, and the blocks are joined::

    <s>user<sep>first text<sep>second text</s><s>assistant<sep>answer</s>

Texts and roles may hold such control strings themselves. Each of these gets a
backslash after its first character (``<\\s>``), or one more if it has some, so none
reaches a tokenizer as a control string and every text can be read back unchanged.

The text comes in segments, each marked as counting for the training loss or not.
Tokenising them one by one gives every token its place in the mask.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.tables import text_of

START, PART, END = "<s>", "<sep>", "</s>"
# Those of this template, and the instruction marks of common chat models.
CONTROL_STRINGS = (START, PART, END, "[INST]", "[/INST]")
# The first characters of control strings, and what follows them.
_AHEAD = {"<": r"(?=\\*(?:s>|/s>|sep>))", r"\[": r"(?=\\*(?:INST\]|/INST\]))"}


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, "|".join(first + rest for first, rest in _AHEAD.items()), r"$0\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, "|".join(rf"(?<={first})\\{rest}" for first, rest in _AHEAD.items()), "")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _merged(turns: Column) -> Column:
    """Blocks (role, texts) of sorted turns: each turn of another role than the one before begins a block."""

    def begins(turn: Column, i: Column) -> Column:
        return F.when((i == 0) | (turn.role != F.get(turns, i - 1).role), i)

    def blocks(starts: Column) -> Column:
        def block(start: Column, k: Column) -> Column:
            size = F.coalesce(F.get(starts, k + 1), F.size(turns)) - start
            return F.struct(F.get(turns, start).role.alias("role"), F.slice(turns, start + 1, size).text.alias("texts"))

        return F.transform(starts, block)

    return _bind(F.filter(F.transform(turns, begins), lambda i: i.isNotNull()), blocks)


def _segments(block: Column, learned: str) -> Column:
    """A block's text in segments; those of a learned role's texts count for the loss."""

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def texts(text: Column, i: Column) -> Column:
        opening = F.when(i == 0, F.concat(F.lit(START), escape(block.role), F.lit(PART))).otherwise(PART)
        return F.array(segment(opening, F.lit(False)), segment(escape(text), block.role == learned))

    return F.concat(F.flatten(F.transform(block.texts, texts)), F.array(segment(F.lit(END), F.lit(False))))


def format_conversations(
    turns: DataFrame, *, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role",
    text_column: str = "text", learned: str = "assistant",
) -> DataFrame:
    """(id, segments): each conversation's training text in segments ``(text, in_loss)``.

    Turns are sorted by ``order_column``, those without one first; ties by role, then by
    text. A null role or text counts as empty, and empty texts stay as turns. Repeated rows
    are turns of their own. Rows without an id form one conversation. Other columns are
    ignored. A conversation's turns meet in one row, as its text does.
    """
    row = F.struct(F.col(order_column).alias("place"), text_of(role_column).alias("role"), text_of(text_column).alias("text"))
    collected = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    blocks = _bind(F.col("turns"), _merged)
    segments = F.flatten(F.transform(blocks, lambda block: _segments(block, learned)))
    return collected.select(F.col("id").alias(id_column), segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments.text, "")


def learned_text(segments: Column) -> Column:
    """The original texts that count for the loss, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.in_loss), lambda s: unescape(s.text)), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""

    def block(text: Column) -> Column:
        def turns(parts: Column) -> Column:
            texts = F.slice(parts, 2, F.size(parts) - 1)
            return F.transform(texts, lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

        return _bind(F.split(F.substr(text, F.lit(len(START) + 1)), PART), turns)

    return F.flatten(F.transform(F.filter(F.split(formatted, END), lambda text: text != ""), block))
