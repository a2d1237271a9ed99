"""Formatting and reading back conversations."""

import random

from pyspark.sql import functions as F

from pawhouse.llm.chat_format import format_conversations, read_trained_texts, read_turns
from tests.llm.helpers import ODD_TEXTS


def test_round_trip(spark):
    # Made-up turns with marker look-alikes, backslashes and odd texts.
    r = random.Random(3)
    parts = ["<turn>", "</turn>", " <text>", "<part>", " <part>", "\\", "\n", " ", "hi", "é😀", "$1", "</turn"]
    rows = []
    for conv in range(40):
        for turn in range(r.randrange(1, 9)):
            text = r.choice(ODD_TEXTS) if r.random() < 0.3 else "".join(r.choice(parts) for _ in range(r.randrange(9)))
            rows.append((conv if conv else None, turn, r.choice(["user", "assistant", "assistant", None, "<turn>\\"]), text, "x"))
    r.shuffle(rows)
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    got = made.select("conv_id", read_turns(F.col("formatted")).alias("t"), read_trained_texts(F.col("formatted"), F.col("loss_spans")).alias("l")).collect()
    assert len(got) == 40
    for row in got:
        turns = [(x[2] or "", x[3] or "") for x in sorted((x for x in rows if x[0] == row.conv_id), key=lambda x: x[1])]
        assert [tuple(t) for t in row.t] == turns
        assert row.l == [t for role, t in turns if role == "assistant"]


def test_same_role_shares_a_header(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, 3, "assistant", "d"), (1, 1, "user", "b")]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert made.formatted == "<turn>user <text>b <part>b <part>c </turn>\n<turn>assistant <text>d </turn>\n"
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
