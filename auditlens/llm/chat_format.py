"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds events of messages: deltas of a streamed text, edits that replace
it, and regenerations that start it anew.  Events are dealt out and sorted by
conversation, folded into final messages, and rendered as
``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Where a text
holds a control string, a backslash is put behind its ``<``; a text that already
has backslashes there gets one more, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold(events: Column) -> Column:
    """Text of a message from its events (seq, kind, text) in order: what follows the last edit or regeneration, with it."""
    return F.array_join(
        F.slice(
            events,
            F.greatest(F.array_max(F.transform(events, lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0))), F.lit(0)) + 1,
            F.size(events),
        )["text"],
        "",
    )


def message_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log with one event for each row.

    Rows of the same turn stay separate messages, ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("message"),
        F.lit(0).cast("long").alias("seq"),
        F.lit("delta").alias("kind"),
        "role",
        "text",
    )


def format_chats(events: DataFrame) -> DataFrame:
    """One formatted transcript for each conversation.

    ``events`` has conv_id, message (its order in the conversation), seq (the
    order of its events), kind (delta, edit or regenerate), role and text; other
    columns are ignored.  Null roles and texts are empty; a line break in a role
    becomes a blank.  Returns conv_id, formatted and parts: the pieces that make
    up ``formatted``, each with ``loss``, true for the assistant's texts only.
    """
    log = events.select(
        "conv_id", "message", "seq", "kind",
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    # One shuffle serves both groupings, as rows of a conversation are together already.
    messages = (
        log.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(F.min("role").alias("role"), fold(F.sort_array(F.collect_list(F.struct("seq", "kind", "text")))).alias("text"))
    )
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    rendered = lambda m: F.array(
        part(F.concat(F.lit(START), escape(m["role"]), F.lit("\n")), F.lit(False)),
        part(escape(m["text"]), m["role"] == "assistant"),
        part(F.lit(END + "\n"), F.lit(False)),
    )
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("messages"))
    parts = F.flatten(F.transform("messages", rendered))
    return chats.select("conv_id", parts.alias("parts")).select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """(role, text) of every turn, read back from a formatted transcript."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)
    body = lambda t: F.substr(t, F.lit(len(START) + 1))
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(body(t), "\n", 1)).alias("role"),
            unescape(F.substr(t, F.position(F.lit("\n"), t) + 1)).alias("text"),
        ),
    )
