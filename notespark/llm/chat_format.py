"""Chat training examples: one per assistant turn, with all turns before it as context.

A turn is written as ``<s>role``, a line feed, its text and ``</s>``.  A text that
holds one of these marks gets a backslash after the mark's first character; marks
that already have backslashes get one more, so reading removes exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

MARK_ENDS = r"(?=/?s>)"
TURN = r"(?s)<s>([^\n]*)\n(.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + MARK_ENDS, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + MARK_ENDS, r"<$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end): only the last reply of an example is trained on.

    ``loss_start`` and ``loss_end`` count code points in ``text``.  Turns are
    taken by ``turn``, equal ones by role and text.  A null role or text counts
    as empty.  Turns after the last reply stay in a closing example that trains
    on nothing, so the last example always holds the whole conversation.  No rows
    give no examples; other columns are not read."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "said")
    head = F.concat(F.lit("<s>"), F.url_encode("role"), F.lit("\n"))
    marked = turns.withColumn("body", escape(F.col("said"))).withColumn(
        "marked", F.concat(head, F.col("body"), F.lit("</s>")))
    examples = marked.select(
        "conv_id", "role", F.row_number().over(order).alias("example"), F.length("body").alias("size"),
        F.lead("conv_id").over(order).isNull().alias("last"),
        F.collect_list("marked").over(order.rowsBetween(W.unboundedPreceding, 0)).alias("context"))
    reply = F.col("role") == "assistant"
    end = F.length("text") - F.length(F.lit("</s>"))
    return (examples.where(reply | F.col("last")).withColumn("text", F.array_join("context", ""))
            .select("conv_id", "example", "text", (end - F.when(reply, F.col("size")).otherwise(0)).alias("loss_start"),
                    end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    roles, texts = (F.regexp_extract_all(text, F.lit(TURN), F.lit(k)) for k in (1, 2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(
        F.url_decode(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Digests of each conversation and of what it trains on, read back from its examples."""
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", unescape(trained).alias("reply")))).alias("replies"))
    line = F.lit("\n")
    return whole.withColumn("turns", read_turns(F.col("text"))).withColumn(
        "trained", F.array_join("replies.reply", "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256)
        .alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
