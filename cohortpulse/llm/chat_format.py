"""Turn conversations into training examples, one for each reply.

A turn is written as ``<s>[INST]role[/INST]text</s>``.  An example holds a
reply of the assistant with all turns before it, and only that reply is
trained on.  Control strings inside a text get a backslash after their first
character (one more if they have some), which ``unescaped`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = r"(?s)<s>\[INST\](.*?)\[/INST\](.*?)</s>"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", "$1$2")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples (conv_id, example, text, loss_start, loss_end) from rows (conv_id, turn, role, text).

    ``example`` counts a conversation's examples from 0.  The loss covers the
    characters of ``text`` from ``loss_start`` to before ``loss_end``.  Turns
    after the last reply come in one more example without loss, so nothing
    said is lost.  Rows are ordered by turn (null first), then by role and
    text, and repeated rows stay.  As each example repeats all turns before
    it, a conversation has to fit in memory.
    """
    said = F.transform(F.sort_array("turns"), lambda x: F.struct(
        (F.coalesce(x.role, F.lit("")) == "assistant").alias("reply"),
        F.concat(F.lit("<s>[INST]"), escaped(x.role), F.lit("[/INST]")).alias("head"), escaped(x.text).alias("body")))
    talks = turns.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns")).select("conv_id", said.alias("said"))
    places = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: F.element_at("said", i).reply | (i == F.size("said")))
    last = F.element_at("said", F.col("place"))
    text = F.array_join(F.transform(F.slice("said", F.lit(1), F.col("place")), lambda x: F.concat(x.head, x.body, F.lit("</s>"))), "")
    end = F.when(last.reply, F.char_length("text") - len("</s>"))
    return (talks.select("conv_id", "said", F.posexplode(places).alias("example", "place"))
            .withColumn("text", text)
            .select("conv_id", "example", "text", (end - F.char_length(last.body)).alias("loss_start"), end.alias("loss_end")))


def turns_of(text: Column) -> Column:
    """The turns (role, text) written in an example."""
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(_TURN), 1).alias("role"), F.regexp_extract_all(text, F.lit(_TURN), 2).alias("text"))
    return F.transform(parts, lambda x: F.struct(unescaped(x["role"]).alias("role"), unescaped(x["text"]).alias("text")))
