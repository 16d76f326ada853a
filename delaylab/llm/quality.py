"""Document quality by weak supervision, with Spark expressions only.

Several rules look at a document, and each votes good, votes bad or abstains.
No rule is trusted in advance: expectation-maximisation finds, from how the votes
of all documents agree, how often each rule votes which way on good and on bad
documents, and so how likely a document with given votes is good.

There are at most 3 ** len(RULES) different combinations of votes, however many
documents there are. Spark counts the documents of each combination, and the
estimation runs over these counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.tables import materialize, row_key, text_of
from delaylab.operators.sizing import broadcast_if_small

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is it that was for on are with as he be at by this from or an a "
    "le la les de des du et en un une que qui est pour dans sur au aux par "
    "der die das und ist von mit zu den dem ein eine im für auf sich als nicht "
    "el los las y del se su para con no al lo es"
).split()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def places(ordered: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1), F.get(ordered, i + 1)
            return F.when((before.hash == x.hash) | (after.hash == x.hash), x.at)

        return F.sort_array(F.filter(F.transform(ordered, repeated), lambda at: at.isNotNull()))

    def add(so_far: Column, at: Column) -> Column:
        return F.struct(
            (so_far.words + at + _WINDOW - F.greatest(at, so_far.end)).alias("words"), (at + _WINDOW).alias("end")
        )

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    counted = F.aggregate(_let(ordered, places), start, add, lambda done: done.words)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(0)


def _repeat_words(words: Column) -> Column:
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(h) - _WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(_WINDOW)])
        )

    return F.when(F.size(words) > _WINDOW, _let(_let(hashes, windows), _covered)).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts of a text that quality rules look at, as one struct of longs.

    Words are separated by ASCII white space. ``n_repeat_words`` are the words in
    five-word windows that occur twice or more in the text, the first time included.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lowered = F.lower(text)

    def measured(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeat_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_common_words": F.regexp_count(lowered, F.lit(rf"(?<![^\x20\x09-\x0D])(?:{'|'.join(COMMON_WORDS)})(?![^\x20\x09-\x0D.,])")),
            "n_marks": F.regexp_count(text, F.lit(r"[!?]{2}|\.{4}")),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])

    return _let(F.filter(F.split(text, _SPACE), lambda w: w != ""), measured)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def _rules() -> dict[str, Column]:
    words, characters = F.col("n_words"), F.col("word_chars")
    symbols, capitals = F.try_divide("n_symbols", characters), F.try_divide("n_capitals", characters)
    common, marks = F.try_divide("n_common_words", words), F.try_divide("n_marks", words)
    length, repeats = F.try_divide(characters, words), F.try_divide("n_repeat_words", words)
    long_enough = words >= 30
    return {
        "symbols": _vote(symbols, symbols < 0.01, symbols > 0.03),
        "capitals": _vote(capitals, capitals < 0.12, capitals > 0.25),
        "marks": _vote(marks, (marks < 0.005) & long_enough, marks > 0.05),
        "common_words": _vote(common, common > 0.12, (common < 0.05) & long_enough),
        "word_length": _vote(length, length.between(3, 9), (length < 2.5) | (length > 15)),
        "repeats": _vote(repeats, (repeats < 0.02) & long_enough, repeats > 0.1),
    }


RULES = ("symbols", "capitals", "marks", "common_words", "word_length", "repeats")


class VoteModel:
    """How likely each vote of each rule is for bad (row 0) and good (row 1) documents."""

    def __init__(self, prior: float, likelihood: np.ndarray):
        self.prior, self.likelihood = prior, likelihood

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
        """Expectation-maximisation over distinct vote combinations (-1, 0, 1) and their counts."""
        n_rules = votes.shape[1]
        total = votes.sum(axis=1)
        good = np.clip(0.7 + 0.1 * total, 0.05, 0.95) - 0.4 * (votes == -1).any(axis=1)
        good = np.clip(good, 0.05, 0.95)
        prior, likelihood = 0.8, np.full((2, n_rules, 3), 1 / 3)
        for _ in range(rounds):
            weight = np.stack([(1 - good) * counts, good * counts])
            held = np.stack([weight @ (votes == v) for v in (-1, 0, 1)], axis=2) + 1.0
            likelihood = held / held.sum(axis=2, keepdims=True)
            prior = (weight[1].sum() + 1) / (weight.sum() + 2)
            before, good = good, cls(prior, likelihood).posterior(votes)
            if len(good) == 0 or np.abs(good - before).max() < 1e-6:
                break
        return cls(prior, likelihood)

    def weights(self) -> np.ndarray:
        """What each vote of each rule adds to the log odds of a good document."""
        return np.log(self.likelihood[1]) - np.log(self.likelihood[0])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.prior / (1 - self.prior)) + sum(
            self.weights()[j, votes[:, j] + 1] for j in range(votes.shape[1])
        )
        return 1 / (1 + np.exp(-odds))

    def accuracies(self) -> np.ndarray:
        """How often each rule is right when it does not abstain."""
        bad, good = 1 - self.prior, self.prior
        right = bad * self.likelihood[0, :, 0] + good * self.likelihood[1, :, 2]
        return right / (right + bad * self.likelihood[0, :, 2] + good * self.likelihood[1, :, 0])

    def probability(self) -> Column:
        """The probability that a document with vote columns ``vote_<rule>`` is good."""
        odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for rule, (bad, none, good) in zip(RULES, self.weights().tolist()):
            vote = F.col(f"vote_{rule}")
            odds = odds + F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def judge_quality(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5
) -> DataFrame:
    """(id, the counts of text_measures, base_failed, quality, kept) for every row of ``documents``.

    ``base_failed`` marks texts of under ten words and texts in which over a fifth
    of the words repeat; they are never kept. The others are kept if their
    ``quality``, the estimated probability that they are good, is at least ``least``.
    Null and empty texts have no words and fail. Repeated rows get a result each,
    and each counts in the estimation. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), text_measures(text_of(text_column)).alias("m"))
    measured = materialize(rows.select("id", "m.*"), "quality-measures")
    votes = [f"vote_{rule}" for rule in RULES]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    voted = measured.withColumns({f"vote_{rule}": vote for rule, vote in _rules().items()})
    table = voted.where("n_words > 0").groupBy(*votes).count().toPandas().sort_values(votes)
    model = VoteModel.fit(table[votes].to_numpy(dtype=np.int64), table["count"].to_numpy(dtype=float))
    return (
        voted.withColumn("base_failed", failed).withColumn("quality", model.probability())
        .select(
            F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"), "quality", *votes,
        )
    )


def keep_good(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without those that judge_quality rejects, rows without an id included.

    Texts that share an id are judged each on its own. Repeated rows share a verdict.
    """
    key = row_key(id_column, text_column)
    judged = judge_quality(documents.select(key.alias("key"), F.col(text_column).alias("text")), id_column="key")
    rejected = judged.where("not kept").select(F.col("key").alias("_rejected"))
    return documents.join(broadcast_if_small(rejected), key == F.col("_rejected"), "left_anti")
