"""Documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, id string, class int, start string, spans string, n long, note string"


def prose(seed: int, words: int) -> str:
    """Made-up prose that shares next to nothing with that of another seed."""
    r = random.Random(seed)
    common = "the of and to in is it that was for".split()
    return " ".join(r.choice(common) if r.random() < 0.4 else "".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(words))


def frame(spark, texts: dict):
    """A documents table with columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, "x", 1, None, "y", None, "kept") for i, t in texts.items()], SCHEMA).repartition(3)


def odd_texts() -> dict:
    return {1: None, 2: "", 3: " \t\n ", 4: "one", 5: "a" * 120_000, 6: prose(6, 30_000), 7: "é 中文 \U0001f600 \x00 end", 8: prose(8, 60)}


def odd_frame(spark):
    """Nulls in every column, a repeated row, and very short and very long texts."""
    whole = frame(spark, odd_texts())
    return whole.union(whole.where("doc_id = 8")).union(spark.createDataFrame([(None,) * 8, (None, prose(9, 50), *(None,) * 6)], SCHEMA))
