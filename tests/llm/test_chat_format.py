"""Formatted conversations can be read back, whatever their texts hold. All turns are made up for the tests."""

import random

from pyspark.sql import functions as F

from delaylab.llm.chat_format import CONTROL_STRINGS, escape, format_conversations, formatted_text, learned_text, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments int, id string"


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, None) for row in rows], SCHEMA).repartition(3)


def _read(frame):
    formatted = format_conversations(frame).select("conv_id", "segments", formatted_text(F.col("segments")).alias("text"))
    rows = formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    return {r.conv_id: (r.text, [tuple(t) for t in r.turns], r.learned) for r in rows.collect()}


def test_neighbours_of_one_role_share_a_block(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    text, turns, learned = _read(_frame(spark, rows))[1]
    assert text == "<s>user<sep>a<sep>b</s><s>assistant<sep>c<sep>d</s><s>user<sep>e</s>"
    assert turns == [("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "d"), ("user", "e")]
    assert learned == "cd"


def test_escaped_texts_hold_no_control_strings_and_come_back(spark):
    r = random.Random(5)
    parts = [*CONTROL_STRINGS, "<", "[", "\\", "/", "s>", "INST]", "$0", "\n", "é", "\U0001f600"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(2000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("escaped", escape(F.col("text")))
    for row in frame.select("text", "escaped", unescape(F.col("escaped")).alias("back")).collect():
        assert row.back == row.text and not any(c in row.escaped for c in CONTROL_STRINGS)


def test_odd_turns_match_a_plain_version(spark):
    r = random.Random(7)
    texts = [None, "", "</s>", "a<sep>b", "<\\s>[INST]", "long " * 30_000, "é\n\n"]
    rows = [
        (r.choice([None, 1, 2, 3]), r.choice([None, 0, 1, 2, 9]), r.choice([None, "", "user", "assistant", "</s>\n"]), r.choice(texts)) for _ in range(120)
    ]
    found = _read(_frame(spark, rows))
    assert set(found) == {row[0] for row in rows}
    for conversation, (_, turns, learned) in found.items():
        own = [(turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conversation]
        assert turns == [row[2:] for row in sorted(own)]
        assert learned == "".join(text for role, text in turns if role == "assistant")


def test_one_long_conversation_stays_quick(spark):
    rows = spark.range(100_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 3 = 0, 'assistant', 'user') AS role", "'text' AS text")
    formatted = format_conversations(rows)
    assert formatted.select(F.size(read_turns(formatted_text(F.col("segments"))))).first()[0] == 100_000


def test_empty_table(spark):
    assert format_conversations(_frame(spark, [])).count() == 0
