"""Chat formatting with column expressions only.

The turns of a conversation are collected, sorted and written into one string
of marked messages.  Neighbouring turns of one role share a message, parted by a
mark, so the exact turns can be read back.  Control strings inside texts are
escaped reversibly: every ``<|`` gets a backslash between its two characters.
The loss mask lists where assistant texts stand in the string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import bound, running

OPEN, CLOSE, NEXT, LINE = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|im_line|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``formatted`` text and ``loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``
    (null first), then role and text, so ties and repeated rows have a fixed
    order and all of them appear.  A null role or text counts as empty; rows
    with a null ``conv_id`` form one conversation.  Other columns are not read;
    no rows give no rows.  Spans are ``(start, end)`` in code points of
    ``formatted``, end exclusive, one per assistant turn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(this: Column, at: Column) -> Column:
        before = F.try_element_at("turns", F.when(at > 0, at).otherwise(F.size("turns") + 1))["role"]
        role = F.replace(escaped(this["role"]), F.lit("\n"), F.lit(LINE))
        header = F.concat(F.when(at > 0, CLOSE).otherwise(""), F.lit(OPEN), role, F.lit("\n"))
        mark = F.when(before.eqNullSafe(this["role"]), NEXT).otherwise(header)
        return F.struct(mark.alias("mark"), escaped(this["text"]).alias("text"), (this["role"] == TRAINED_ROLE).alias("trained"))

    parts = sorted_turns.select("conv_id", F.transform("turns", part).alias("parts"))
    whole = F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(CLOSE))
    ends = running(F.transform("parts", lambda p: F.length(p["mark"]) + F.length(p["text"])), lambda a, b: a + b)

    def span(p: Column, end: Column) -> Column:
        return F.when(p["trained"], F.struct((end - F.length(p["text"])).cast("int").alias("start"), end.cast("int").alias("end")))

    return parts.select("conv_id", whole.alias("formatted"), F.filter(F.zip_with("parts", ends, span), lambda s: s.isNotNull()).alias("loss_spans"))


def texts_at(text: Column, spans: Column) -> Column:
    """The parts of ``text`` at ``spans`` of code points.

    In UTF-32 every code point has four bytes, so a part is found without
    reading the text before it.
    """
    return bound(F.encode(text, "UTF-32"), lambda wide: F.transform(spans, lambda s: F.decode(F.substring(wide, 4 * s["start"] + 1, 4 * (s["end"] - s["start"])), "UTF-32")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    messages = F.slice(F.split(formatted, r"<\|im_start\|>", -1), F.lit(2), F.greatest(F.lit(0), F.size(F.split(formatted, r"<\|im_start\|>", -1)) - 1))

    def turns(message: Column) -> Column:
        role = unescaped(F.replace(F.substring_index(message, "\n", 1), F.lit(LINE), F.lit("\n")))
        body = message.substr(F.length(F.substring_index(message, "\n", 1)) + 2, F.length(message))
        texts = F.split(body.substr(F.lit(1), F.length(body) - len(CLOSE)), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from them.

    Per conversation: turns and their digest, length and digest of the text
    under the loss mask, and the length of the formatted text.
    """
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.transform(texts_at(F.col("formatted"), F.col("loss_spans")), unescaped)
    read = read.withColumn("trained", F.array_join(trained, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
