"""Chat transcripts for training, rebuilt from the event log of conversations in DataFrame operations only.

A log holds what happened to the messages of a conversation: streamed pieces, edits and regenerations.
It is partitioned by conversation, put in order and folded into the final messages. These are rendered
into one transcript per conversation, with the ranges that a model learns from.

A message is rendered as ``<s>[INST]role[/INST]text</s>``. Where a role or text itself holds one of these
control strings, a backslash goes after its first character; reading a transcript takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, HEAD_END, END = "<s>[INST]", "[/INST]", "</s>"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless; ``unescape`` gives back the same text."""
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", "$1$2")


def turn_events(turns: DataFrame) -> DataFrame:
    """Whole turns (conv_id, turn, role, text) as events, one message each.

    Rows that share a turn number stay messages of their own, ordered by role and text; those without
    a number come first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", place.alias("seq"), place.alias("turn"), F.lit("delta").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, turn, role, text) of a log of conv_id, seq, turn, kind, role and text.

    A ``delta`` (or null) adds its text to the message of its turn. An ``edit`` replaces the message. A
    ``regenerate`` does so too and takes away all later turns logged before it. An event logged twice counts
    once, one without ``seq`` comes first. A message has the last role given; null roles and texts are empty.
    """
    conversation = Window.partitionBy("conv_id")
    message = Window.partitionBy("conv_id", "turn")
    event = F.struct("seq", "kind", "text", "role")
    seq = F.coalesce("seq", F.lit(-(1 << 63)))
    restarted = F.max(F.when(F.col("kind") == "regenerate", seq)).over(conversation.orderBy("turn"))
    replaced = F.max(F.when(F.col("kind") == "edit", seq)).over(message)
    logged = events.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), seq.alias("seq"),
                           F.coalesce(F.greatest(restarted, replaced), seq).alias("since"),
                           F.lag(event).over(message.orderBy("seq", "kind", "text", "role")).eqNullSafe(event).alias("again"))
    return logged.where("seq >= since AND NOT again").groupBy("conv_id", "turn").agg(
        F.coalesce(F.expr("max_by(role, seq) FILTER (WHERE role IS NOT NULL)"), F.lit("")).alias("role"),
        F.expr("listagg(text, '') WITHIN GROUP (ORDER BY seq, text)").alias("text"))


def render(messages: DataFrame, learned: str = LEARNED) -> DataFrame:
    """One transcript per conversation: conv_id, formatted, loss.

    ``loss`` lists the byte ranges (first, size) of ``formatted`` in UTF-8 that hold texts of the role
    ``learned``, in order; only these count for the loss in training.
    """
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(HEAD_END))
    parts = messages.select("conv_id", "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.octet_length("head") + F.octet_length("body") + len(END)
    first = F.sum(size.cast("long")).over(so_far) - len(END) - F.octet_length("body")
    return parts.withColumn("first", first).groupBy("conv_id").agg(
        F.expr(f"listagg(concat(head, body, '{END}'), '') WITHIN GROUP (ORDER BY turn)").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned, F.struct("first", F.octet_length("body").alias("size"))))
                     ).alias("loss"))


def read_transcripts(transcripts: DataFrame) -> DataFrame:
    """Take transcripts apart: conv_id, formatted, ``turns`` (role and text of each) and ``learned``, the texts under the loss."""
    def turn(rendered: Column) -> Column:
        role_and_text = F.split(F.substring(rendered, len(OPEN) + 1, (1 << 31) - 1), r"\[/INST\]", 2)
        return F.struct(unescape(role_and_text[0]).alias("role"), unescape(role_and_text[1]).alias("text"))

    def learned(span: Column) -> Column:
        raw = F.col("formatted").cast("binary")
        return unescape(F.substring(raw, (span["first"] + 1).cast("int"), span["size"]).cast("string"))

    rendered = F.split("formatted", END)
    return transcripts.select("conv_id", "formatted", F.transform(F.slice(rendered, 1, F.size(rendered) - 1), turn).alias("turns"),
                              F.transform("loss", learned).alias("learned"))


def digest_transcripts(transcripts: DataFrame) -> DataFrame:
    """Counts and digests of what the transcripts hold, read back from them, one row per conversation."""
    learned = F.array_join("learned", "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_transcripts(transcripts).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
