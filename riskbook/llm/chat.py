"""Conversations as training examples, one for every assistant turn.

Each assistant turn is an example of its own: all turns before it are context,
and its reply alone is trainable. An example holds its whole text, so the output
grows with the square of a conversation's turns, as prefixes do; a task holds one
conversation's text at a time, never its examples.

Control strings that turn up inside a text are escaped, so no text can end its
turn or start another, and reading back gives every text unchanged.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
#: Characters of examples that a task gathers before it hands them on.
BATCH_CHARS = 4_000_000


def escaped(text: Column) -> Column:
    """Every control string starts with ``<|``; a backslash goes between the two
    characters, and one more where a text has backslashes there itself."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in an example's text, as before formatting."""
    turns = [turn.removeprefix(OPEN).split(BODY) for turn in text.split(CLOSE)[:-1]]
    return [(unescaped(role), unescaped(said)) for role, said in turns]


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 0), formatted (the turn with its markers), reply_start
    and reply_end (the trainable part of ``formatted``, null without one) and last.

    Turns sort by ``turn``, null last; repeated turns all count, in the order of role
    and text. A null role or text is empty; only the role "assistant" is trained on.
    Rows with a null conv_id are one conversation. Other columns are dropped.
    """
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), F.concat(F.lit(OPEN), escaped(role), F.lit(BODY)).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body")
    spoken = F.col("role") == "assistant"
    return turns.select(
        "conv_id", (F.row_number().over(in_order) - 1).cast("long").alias("position"),
        F.concat("head", "body", F.lit(CLOSE)).alias("formatted"),
        F.when(spoken, F.length("head")).alias("reply_start"),
        F.when(spoken, F.length("head") + F.length("body")).alias("reply_end"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("last"))


EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long, whole boolean"


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn: conv_id, example (from 0), text (the turn and
    all before it), loss_start and loss_end (its reply, in characters of ``text``) and
    whole (whether no turn follows).

    A conversation that doesn't end with a reply has one more row, without a number
    or a trainable part, so that the turns after its last reply are kept too. For nulls
    and repeated turns see ``formatted_turns``. The examples of a conversation come one
    after another, in order.
    """
    def expand(batches):
        last, context, example = object(), "", 0
        rows, gathered = [], 0
        for batch in batches:
            for turn in batch.to_pylist():
                if turn["conv_id"] != last:
                    last, context, example = turn["conv_id"], "", 0
                start, replies = len(context), turn["reply_start"] is not None
                context += turn["formatted"]
                if replies or turn["last"]:
                    rows.append({
                        "conv_id": last, "example": example if replies else None, "text": context,
                        "loss_start": start + turn["reply_start"] if replies else None,
                        "loss_end": start + turn["reply_end"] if replies else None, "whole": turn["last"]})
                    gathered += len(context)
                example += replies
                if gathered >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, gathered = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("whole", pa.bool_())])
    turns = formatted_turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return turns.mapInArrow(expand, EXAMPLES)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, a digest of them, the
    characters and a digest of all replies under the loss masks, and the characters of
    the longest example.

    Only the masked part of each example and the text of the longest go on to the
    digests, so these take no more memory than one conversation.
    """
    def digest(batches):
        loss, loss_chars = hashlib.sha256(), 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                reply = unescaped(row["reply"] or "")
                loss.update(reply.encode())
                loss_chars += len(reply)
                if row["text"] is not None:
                    turns = read_turns(row["text"])
                    read = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                    done.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": read.hexdigest(),
                                 "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(),
                                 "formatted_chars": len(row["text"])})
                    loss, loss_chars = hashlib.sha256(), 0
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    reply = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    masked = prefix_target_examples(conversations).select(
        "conv_id", reply.alias("reply"), F.when(F.col("whole"), F.col("text")).alias("text"))
    return masked.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
