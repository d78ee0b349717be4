"""Chat conversations as training examples, one per assistant reply.

Each reply becomes an example of its own: every earlier turn is context and only that reply is
trainable. A turn is written as ``### role: text</turn>`` and a line break. Inside a text a backslash
goes before every backslash, every ``#`` and the slash of ``</turn>``, so the markers cannot occur
there; roles are URL-encoded. Both can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with control strings broken up by backslashes."""
    doubled = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("#"), F.lit("\\#"))
    return F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of each conversation (columns conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (from 1), ``formatted`` (context and reply), and the trainable
    span ``loss_start`` (0-based) and ``loss_length`` in characters. Turns after the last reply, or of
    a conversation without one, form a last example whose span is empty, so no turn is lost. Rows are
    ordered by turn, then role and text; nulls come first and count as empty text or role. Repeated rows
    are repeated turns. Further columns are ignored.
    """
    said = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    written = whole.select(
        "conv_id",
        F.transform("said", lambda s: s["role"] == TRAINED_ROLE).alias("trained"),
        F.transform("said", lambda s: F.concat(F.lit(TURN_START), F.url_encode(s["role"]), F.lit(ROLE_END))).alias("heads"),
        F.transform("said", lambda s: escape(s["text"])).alias("texts"))
    rendered = written.withColumn("parts", F.transform(
        F.arrays_zip("heads", "texts"), lambda t: F.concat(t["heads"], t["texts"], F.lit(TURN_END))))
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")),
                    lambda i: F.get("trained", i - 1) | (i == F.size("parts")))
    placed = rendered.select("*", F.posexplode(ends).alias("nth", "end"))
    head, text = F.get("heads", F.col("end") - 1), F.get("texts", F.col("end") - 1)
    context = F.array_join(F.slice("parts", F.lit(1), F.col("end") - 1), "")
    return (placed.select("conv_id", (F.col("nth") + 1).alias("example"), context.alias("context"),
                          head.alias("head"), text.alias("reply"), F.get("trained", F.col("end") - 1).alias("trained"))
            .select("conv_id", "example", F.concat("context", "head", "reply", F.lit(TURN_END)).alias("formatted"),
                    F.char_length(F.concat("context", "head")).alias("loss_start"),
                    F.when(F.col("trained"), F.char_length("reply")).otherwise(0).alias("loss_length")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, ROLE_END, 1)
        return F.struct(F.url_decode(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"),
                        unescape(F.substr(part, F.char_length(role) + len(ROLE_END) + 1)).alias("text"))
    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of the turns and of the trainable text, read back
    from its examples."""
    examples = reply_examples(turns).withColumn(
        "loss", unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length"))))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    back = whole.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("bigint").alias("formatted_chars"))
