"""Formatting conversations for training on one reply at a time.

Every assistant turn becomes its own example: all turns before it are context
and only its text is trainable.  The examples of a conversation are prefixes
of one formatted text, so that text is kept once and each example is a triple
of positions in it; ``expanded`` writes the examples out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn reads ``<role>text</turn>`` and a line break.
CLOSE = "</turn>\n"


def escaped(text):
    """Text without the characters that markup uses: backslash becomes ``\\s`` and ``<`` becomes ``\\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescaped(text):
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``examples``.

    ``examples`` has one ``(context_end, reply_end)`` for each turn of the
    ``trained`` role, in order, in code points: the context is the text before
    ``context_end``, the trainable reply what follows up to ``reply_end``.

    Rows are ordered by turn, nulls first, equal turns by role and text;
    repeated rows stay.  A null text or role is empty.  Rows with a null
    conversation form one conversation.  Without a trained turn there are no
    examples.  Other columns are ignored.
    """
    blank = F.lit("")
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), blank).alias("role"),
                    F.coalesce(F.col(text), blank).alias("text"))
    whole = turns.select(F.col(conversation).alias("_conv"), said.alias("_said")).groupBy("_conv").agg(
        F.sort_array(F.collect_list("_said")).alias("_turns"))
    pieces = F.transform("_turns", lambda t: F.struct(
        (t["role"] == trained).alias("trained"), F.concat(F.lit("<"), F.replace(escaped(t["role"]), F.lit(">"), F.lit("\\g")),
                                                          F.lit(">")).alias("head"), escaped(t["text"]).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<context_end:int,reply_end:int>>").alias("found"))

    def place(done, p):
        context = done["at"] + F.length(p["head"])
        reply = context + F.length(p["body"])
        example = F.array(F.struct(context.alias("context_end"), reply.alias("reply_end")))
        return F.struct((reply + len(CLOSE)).alias("at"),
                        F.when(p["trained"], F.concat(done["found"], example)).otherwise(done["found"]).alias("found"))

    return whole.withColumn("_pieces", pieces).select(
        F.col("_conv").alias(conversation),
        F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("_pieces", start, place)["found"].alias("examples"))


def expanded(formatted: DataFrame) -> DataFrame:
    """Write every example out: ``example`` number from 0, ``context`` and ``reply``, both as formatted.

    The contexts of a conversation repeat its beginning, so this output grows
    with the square of its turns; write it where a trainer needs it.
    """
    others = [c for c in formatted.columns if c not in ("formatted", "examples")]
    one = formatted.select(*others, "formatted", F.posexplode("examples").alias("example", "_e"))
    return one.select(*others, "example", F.expr("substring(formatted, 1, _e.context_end)").alias("context"),
                      F.expr("substring(formatted, _e.context_end + 1, _e.reply_end - _e.context_end)").alias("reply"))


def read_turns(formatted):
    """An expression: the ``(role, text)`` of every turn in a formatted text."""
    # No text or role holds "<", so every "<" opens a turn or closes one.
    marks = F.filter(F.split(formatted, "<"), lambda m: ~m.startswith("/turn>") & (m != ""))
    return F.transform(marks, lambda m: F.struct(
        unescaped(F.replace(F.substring_index(m, ">", 1), F.lit("\\g"), F.lit(">"))).alias("role"),
        unescaped(F.substring(m, F.locate(">", m) + 1, F.length(m))).alias("text")))


def read_replies(formatted, examples):
    """An expression: the trainable text of every example, in order."""
    return F.transform(examples, lambda e: unescaped(
        F.substring(formatted, e["context_end"] + 1, e["reply_end"] - e["context_end"])))
