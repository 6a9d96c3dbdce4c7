"""Chat transcripts from an event log, rendered for training.

A conversation's log holds events in sequence: ``message`` sets a message's text,
``delta`` appends a streamed part, ``edit`` replaces the text, and ``regenerate``
discards it, so that later deltas build the new answer.  Folding the log gives
each message's final text; rendering joins the messages by a template and marks
what a model is trained on, the assistant's texts.

The template writes ``<|role|>text<|end|>`` and a line feed per message.  Inside
roles and texts a backslash breaks up every control string, so a transcript
always reads back to the same messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the final text of every message.

    ``events`` has conv_id, seq (order in the conversation), message (which one
    it changes, and the order of messages), kind, role and text.  The last event
    other than a delta sets the text, and the deltas after it are appended.
    Events of equal seq count in the order of their texts; null texts are
    empty; the latest role that isn't null holds.
    """
    log = Window.partitionBy("conv_id", "message")
    base = F.max(F.when(F.coalesce("kind", F.lit("message")) != "delta", F.col("seq"))).over(log)
    parts = F.array_sort(F.collect_list(F.struct("seq", F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))))
    return (
        events.withColumn("_base", base).withColumn("_role", F.last("role", True).over(log.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .filter(F.col("_base").isNull() | F.col("seq").isNull() | (F.col("seq") >= F.col("_base")))
        .groupBy("conv_id", "message")
        .agg(F.max("_role").alias("role"), F.array_join(parts.getField("text"), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, pieces) per conversation; the pieces' texts joined are the transcript.

    Each piece has text and loss, true for what the model learns to write: the
    assistant's texts.  A conversation is one value, so its messages meet in one
    task; a null conv_id is a conversation of its own.
    """

    def written(m: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        start = F.concat(F.lit("<|"), escape(F.coalesce(m["role"], F.lit(""))), F.lit("|>"))
        text = escape(F.coalesce(m["text"], F.lit("")))
        return F.when(m["role"] == "assistant", F.array(piece(start, False), piece(text, True), piece(F.lit(END), False))).otherwise(
            F.array(piece(F.concat(start, text, F.lit(END)), False))
        )

    ordered = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    return messages.groupBy("conv_id").agg(ordered.alias("m")).select("conv_id", F.flatten(F.transform("m", written)).alias("pieces"))


def transcript(pieces: str = "pieces") -> Column:
    """The rendered text of a conversation."""
    return F.array_join(F.col(pieces)["text"], "")


def parse(text: Column) -> Column:
    """The messages (role, text) of a rendered text."""
    written = F.split(text, r"<\|end\|>\n")

    def message(m: Column) -> Column:
        role = F.substring_index(F.substring(m, 3, 2**31 - 1), "|>", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(m, F.length(role) + 5)).alias("text"))

    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), message)


def digests(rendered: DataFrame) -> DataFrame:
    """Per conversation, what reading its pieces back gives: turn count, digests of all turns and of the trained text, lengths."""
    turn = lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))
    learnt = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    read = rendered.select("conv_id", transcript().alias("formatted"), learnt.alias("learnt")).withColumn("turns", parse(F.col("formatted")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
