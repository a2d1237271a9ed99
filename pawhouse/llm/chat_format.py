"""Chat conversations as training text with a loss mask, by Spark expressions only.

A conversation's turns are collected as structs and sorted; neighbouring turns of
one role share one header. The template is

    <turn>ROLE <text>TEXT <part>NEXT TEXT OF THE SAME ROLE </turn>

with a line break after each block. Its markers are always written after a
blank or a line break; a marker inside a text gets a backslash in front, which
reading takes off again, so every text comes back as it was.

Defined results for odd input: a null text or role is empty; turns with equal
numbers follow in order of role and text; repeated rows are repeated turns; rows
without a conv_id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_MARKER = "(</?turn>|<text>|<part>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKER, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _MARKER, "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted, loss_spans.

    ``loss_spans`` are the (start, length) stretches of ``formatted``, in code
    points, that a model is trained on.
    """
    empty = F.lit("")
    turn = F.struct("turn", escape(F.coalesce("role", empty)).alias("role"), escape(F.coalesce("text", empty)).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        opens = F.coalesce(F.get("turns", i - 1).getField("role") != t.role, F.lit(True))
        closes = F.coalesce(F.get("turns", i + 1).getField("role") != t.role, F.lit(True))
        return F.struct(F.when(opens, F.concat(F.lit("<turn>"), t.role, F.lit(" <text>"))).otherwise(" <part>").alias("before"),
                        t.text.alias("text"), F.when(closes, " </turn>\n").otherwise("").alias("after"),
                        (t.role == trained_role).alias("trained"))

    def place(state: Column, p: Column) -> Column:
        start = state.upto + F.length(p.before)
        spans = F.when(p.trained, F.concat(state.spans, F.array(F.struct(start.alias("start"), F.length(p.text).alias("length"))))).otherwise(state.spans)
        return F.struct((start + F.length(p.text) + F.length(p.after)).alias("upto"), spans.alias("spans"))

    nowhere = F.struct(F.lit(0).alias("upto"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (sorted_turns.withColumn("pieces", F.transform("turns", piece))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p.before, p.text, p.after)), "").alias("formatted"),
                    F.aggregate("pieces", nowhere, place, lambda s: s.spans).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of (role, text), that a formatted conversation was made from."""
    blocks = F.filter(F.split(formatted, " </turn>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, " <text>", 1)
        role = unescape(F.substr(head, F.lit(len("<turn>") + 1)))
        texts = F.split(F.substr(block, F.length(head) + len(" <text>") + 1), " <part>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as an array."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length)))
