"""Format conversations as training texts with a loss mask, using Spark expressions only.

A block opens with ``### Role:`` on a line of its own and holds the turns of that role that follow each
other; every turn ends with ``</turn>`` on the same line as its last word.  Inside roles and texts the
control strings are written as two-character codes, so a formatted conversation reads back exactly.

The output is a list of segments.  Their concatenation is the training text; the segments marked ``loss``
are those a model learns to write: the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, HEADER_END, TURN_END = "### ", ":\n", "</turn>\n"
ASSISTANT = "assistant"

#: Control strings and the codes that stand for them; the backslash comes first, as codes begin with it.
CODES = (("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\t"), (":\n", "\\c"))


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    for control, code in CODES:
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for control, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``segments`` (structs ``text, loss``) and ``formatted`` text.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are sorted by ``turn``; ties by role, then text.
    A NULL role or text counts as empty, a NULL turn comes first, a NULL ``conv_id`` is a conversation
    like others, repeated rows are repeated turns.  An empty table gives no conversation.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each turn beside the role before it: a block opens where the role changes.
    roles = F.concat(F.array(F.lit(None).cast("string")), F.transform("turns", lambda t: t["role"]))
    paired = sorted_turns.withColumn("paired", F.zip_with(
        "turns", F.slice(roles, 1, F.size("turns")),
        lambda t, before: F.struct(t["role"].alias("role"), t["text"].alias("text"),
                                   (~t["role"].eqNullSafe(before)).alias("opens"))))

    def written(t: Column) -> Column:
        header = F.when(t["opens"], F.concat(F.lit(HEADER), escape(t["role"]), F.lit(HEADER_END))).otherwise("")
        return F.array(_segment(header, F.lit(False)), _segment(escape(t["text"]), t["role"] == ASSISTANT),
                       _segment(F.lit(TURN_END), F.lit(False)))

    merged = paired.select("conv_id", F.flatten(F.transform("paired", written)).alias("segments"))
    return merged.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (structs ``role, text``) that a formatted conversation was made of, in order."""
    blocks = F.slice(F.split(formatted, HEADER), 2, F.length(formatted) + 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, HEADER_END, 1)
        texts = F.split(F.substr(block, F.length(role) + len(HEADER_END) + 1), TURN_END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: counts and digests per conversation."""
    read = (format_conversations(turns)
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learnt", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                           lambda s: unescape(s["text"])), "")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
