"""Chat formatting that can be read back exactly.

A turn is written as ``[INST]role[/INST]text</s>`` and turns follow each other
without anything between.  Text that itself holds one of these control strings
would be read as a marker, so the text is parsed back and compared with the
source, and what differs is written again with a backslash inside each control
string (one more if it has some already).  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SPEAKER_END, TURN_END = "[INST]", "[/INST]", "</s>"
#: What stands around a role.
MARKER = r"\[/?INST\]"
#: A control string, with any number of backslashes after its first character.
CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(turns: Column) -> Column:
    """Formatted text of an array of structs (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(SPEAKER_END), t["text"], F.lit(TURN_END))), "")


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted text; ``body`` is the text as it stands there.

    Every control string without a backslash is a marker, so a role or text ends at the next one.
    """
    parts = F.split(formatted, TURN_END)
    turns = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        pieces = F.split(part, MARKER)
        role, body = F.get(pieces, F.lit(1)), F.get(pieces, F.lit(2))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"), body.alias("body"))

    return F.transform(turns, turn)


def _said(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_chats(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation, from one row per turn.

    Turns stand in order of ``turn`` (null first), then role and text; repeated
    rows are turns of their own.  A null role or text counts as empty, null
    ids form one conversation, and an empty table gives an empty result.
    ``loss_spans`` holds start (from 1) and length, in code points, of what the
    assistant said.  A text that can't be read back unchanged raises an error.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    chats = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(_said(F.sort_array(F.collect_list(said))).alias("source"))
    plain = chats.withColumn("formatted", render(F.col("source")))
    safe = F.transform("source", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    same = _said(parse(F.col("formatted"))) == F.col("source")
    checked = plain.withColumn("formatted", F.when(same, F.col("formatted")).otherwise(render(safe)))
    kept = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation can't be read back from its formatted text")))
    return checked.select("conv_id", kept.alias("formatted")).withColumn("loss_spans", loss_spans(F.col("formatted")))


def loss_spans(formatted: Column) -> Column:
    """Where the assistant's texts stand in a formatted text."""
    extra = len(OPEN) + len(SPEAKER_END) + len(TURN_END)

    def step(state: Column, t: Column) -> Column:
        head = F.length(escape(t["role"]))
        start = state["at"] + len(OPEN) + len(SPEAKER_END) + head
        span = F.struct(start.cast("long").alias("start"), F.length(t["body"]).cast("long").alias("length"))
        spans = F.when(t["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + extra + head + F.length(t["body"])).cast("long").alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return F.aggregate(parse(formatted), empty, step)["spans"]


def digests(chats: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from formatted chats."""
    turns = F.col("turns")
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int")))), "")
    return chats.withColumn("turns", parse(F.col("formatted"))).withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
