r"""Conversations as training text that parses back to exactly the turns it was made from.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. The rendered turn is
parsed again by the same grammar that readers use; a turn that does not come back
identical holds something that reads as a control string, and is rendered with ``<|``
escaped as ``<\|`` (one backslash more for every level already there). A turn that
still differs stops the job. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE_IN_ROLE = "<|line|>"


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``; text with a bare control string is null."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(head) + 2)
        role = F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE_IN_ROLE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), F.when(~F.contains(text, F.lit("<|")), unescape(text)).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def _segments(role: Column, text: Column, trained: Column) -> Column:
    """A rendered turn in three segments: header, text and end, each marked as trained on or not."""
    part = lambda content, loss: F.struct(content.alias("content"), loss.alias("in_loss"))
    return F.array(part(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), part(text, trained), part(F.lit(END), F.lit(False)))


def formatted_text(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["content"]), "")


def loss_text(segments: Column) -> Column:
    """The text trained on, as the speaker wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["content"])), "")


def format_conversations(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id and ``segments``, ``array<struct<content, in_loss>>``.

    The contents joined are the formatted conversation; ``in_loss`` marks the texts of ``trained_role``.
    Null roles and texts count as empty. Turns are ordered by number (null first), equal numbers by role
    and text; repeated rows are repeated turns. Rows without an id form one conversation.
    """
    rows = conversations.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    role, text, trained = F.col("role"), F.col("text"), F.col("role") == trained_role
    plain = _segments(role, text, trained)
    escaped = _segments(F.replace(escape(role), F.lit("\n"), F.lit(LINE_IN_ROLE)), escape(text), trained)
    source = F.array(F.struct(role, text))
    comes_back = lambda segments: F.coalesce(parse_turns(formatted_text(segments)) == source, F.lit(False))
    rendered = F.when(comes_back(plain), plain).when(comes_back(escaped), escaped).otherwise(
        F.raise_error(F.lit("a turn does not parse back to its source"))
    )
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "segments")))
    return (
        rows.withColumn("segments", rendered)
        .groupBy("id")
        .agg(turns.alias("turns"))
        .select(F.col("id").alias(id_column), F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"))
    )


def read_back(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Digests of what a reader gets from formatted conversations: turns, trained text and lengths."""
    whole = formatted.select(id_column, formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    turns = whole.select(id_column, parse_turns(F.col("formatted")).alias("turns"), "formatted", "loss")
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
