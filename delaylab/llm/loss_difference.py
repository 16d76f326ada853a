"""Cross-entropy difference: how much more a text reads like a target corpus than like all text.

Two models, one of the target documents and one of all documents, share one
vocabulary and differ only in their counts. Each gives a word the mean of two
losses: that of the word alone, and that of the word after the one before it. A
text is read as a ring, so its first word follows its last.

A text's loss is then a sum over its grams (words and pairs of neighbouring words)
of terms that depend on nothing but a gram's own count. So every gram, however
rare, meets its count in one shuffle, and no machine holds a whole model. Grams
so common that they would crowd one task are counted and scored beside the texts
instead. Which grams these are is read off a sample; it changes no result.

Counts leave out the text that is scored, so that target documents gain nothing
from having been counted themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.hashing import mix, slices, word_hashes
from delaylab.llm.tables import materialize

# What is added to every count of the background model, so that unseen grams have a probability.
SMOOTHING = 0.05
# Common grams are looked for in this share of the documents.
SAMPLE = 0.05
# A common gram is at least one in this many, so there can't be more of them than that.
COMMON = 500_000
# Words of the corpus to a bucket of rare grams.
BUCKET_WORDS = 1_000_000
_PAIR = np.uint64(1)


@dataclass(frozen=True)
class Model:
    """Sizes of a corpus, from which a gram's count gives its part of a text's loss, in nats."""

    words: int
    vocabulary: int
    smoothing: float

    def pair_loss(self, count, log: Callable):
        return -log(count + self.smoothing) / 2

    def word_loss(self, count, log: Callable):
        """The loss of the word alone, and what it adds as the one before another word."""
        spread = self.smoothing * self.vocabulary
        return (log(count + spread) - log(count + self.smoothing) + math.log(self.words + spread)) / 2


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every text's different grams, with their text and number, and each text's number of words. Pairs are odd."""
    words, at = word_hashes(texts)
    n_words = np.diff(at)
    before = np.roll(words, 1)
    held = n_words > 0
    before[at[:-1][held]] = words[at[1:][held] - 1]
    grams = np.concatenate([mix(before * np.uint64(3) + words) | _PAIR, words & ~_PAIR])
    owner = np.tile(np.repeat(np.arange(len(texts)), n_words), 2)
    _, one, n = np.unique(mix(grams + mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
    # In the order of the texts, so that equal keys stay together and compress well.
    order = np.argsort(one)
    one = one[order]
    return grams[one], owner[one], n[order], n_words


def _find(common: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each gram is in the sorted ``common`` ones, and whether it is there at all."""
    if not len(common):
        return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
    place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    return place, common[place] == grams


def _corpus_models(rows: DataFrame) -> dict[str, Model]:
    """Both models' sizes. The shared vocabulary is estimated to within a few percent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words, at = word_hashes(batch.column(1))
            in_target = np.repeat(batch.column(2).to_numpy(zero_copy_only=False), np.diff(at))
            different, place = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(different.view(np.int64)), pa.array(np.bincount(place, minlength=len(different)).astype(np.int64)),
                    pa.array(np.bincount(place, weights=in_target, minlength=len(different)).astype(np.int64)),
                ],
                ["word", "background", "target"],
            )

    size = rows.mapInArrow(count, "word long, background long, target long").agg(
        F.approx_count_distinct("word", 0.02).alias("vocabulary"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("target", "background")]
    ).first()
    # Smoothing in proportion to the corpora: a gram unseen in both is as likely in one as in the other.
    share = (size["target"] + 1) / (size["background"] + 1)
    vocabulary = max(size["vocabulary"], 1)
    return {
        "target": Model(size["target"], vocabulary, SMOOTHING * share), "background": Model(size["background"], vocabulary, SMOOTHING)
    }


def _common_grams(rows: DataFrame, sample: float, words: int) -> np.ndarray:
    """The grams, sorted, that are at least one in COMMON of a sample of a corpus of so many words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            grams, _, n, _ = _grams(batch.column(1))
            different, place = np.unique(grams, return_inverse=True)
            total = np.bincount(place, weights=n, minlength=len(different)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(total)], ["gram", "n"])

    counted = rows.sample(sample, seed=1).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") > max(2, 2 * words * sample / COMMON)).select("gram").toPandas()
    return np.sort(top["gram"].to_numpy(dtype=np.int64).view(np.uint64))


def _common_counts(rows: DataFrame, common: np.ndarray) -> dict[str, np.ndarray]:
    """How often each common gram occurs in all documents and in those of the target."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(common)), dtype=np.int64)
        for batch in slices(batches, 1):
            grams, owner, n, _ = _grams(batch.column(1))
            place, known = _find(common, grams)
            in_target = batch.column(2).to_numpy(zero_copy_only=False)[owner[known]]
            for row, weights in zip(total, (n[known], n[known] * in_target)):
                row += np.bincount(place[known], weights=weights, minlength=len(common)).astype(np.int64)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(row[seen]) for row in total]], ["place", "background", "target"])

    found = {m: np.zeros(len(common)) for m in ("background", "target")}
    if len(common):
        counted = rows.mapInArrow(count, "place long, background long, target long").groupBy("place")
        table = counted.agg(*[F.sum(m).alias(m) for m in found]).toPandas()
        for m, counts in found.items():
            counts[table["place"].to_numpy(dtype=np.int64)] = table[m]
    return found


def _common_losses(rows: DataFrame, common: np.ndarray, counts: dict[str, np.ndarray], models: dict[str, Model]) -> DataFrame:
    """(key, n_words, target, background) for every text: its words and the loss of its common grams."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            grams, owner, n, n_words = _grams(batch.column(1))
            place, known = _find(common, grams)
            place, owner, n, is_pair = place[known], owner[known], n[known], (grams[known] & _PAIR) == _PAIR
            own = {"background": n, "target": n * batch.column(2).to_numpy(zero_copy_only=False)[owner]}
            sums = []
            for m in ("target", "background"):
                others = counts[m][place] - own[m]
                loss = np.where(is_pair, models[m].pair_loss(others, np.log), models[m].word_loss(others, np.log))
                sums.append(pa.array(np.bincount(owner, weights=n * loss, minlength=len(n_words)).astype(np.float64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), *sums, batch.column(3)], ["key", "n_words", "target", "background", "id"])

    return rows.mapInArrow(score, f"key long, n_words long, target double, background double, id {dict(rows.dtypes)['id']}")


def _rare_losses(rows: DataFrame, common: np.ndarray, models: dict[str, Model]) -> DataFrame:
    """(key, target, background): the loss of the grams of each text that are not common."""

    buckets = max(256, models["background"].words // BUCKET_WORDS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each bucket of grams and megabyte of texts: lists side by side compress better than single rows."""
        for batch in slices(batches, 1):
            grams, owner, n, _ = _grams(batch.column(1))
            rare = np.flatnonzero(~_find(common, grams)[1])
            bucket = (mix(grams[rare]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rare, bucket = rare[order], bucket[order]
            begins = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends, texts = pa.array(np.append(begins, len(rare)), pa.int32()), pa.array(owner[rare])
            lists = [pa.array(grams[rare].view(np.int64)), batch.column(0).take(texts), pa.array(n[rare].astype(np.int32)), batch.column(2).take(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[begins]), *[pa.ListArray.from_arrays(ends, x) for x in lists]], ["bucket", "gram", "key", "n", "is_target"]
            )

    def score(bucket: pa.Table) -> pa.Table:
        """What the grams of a bucket add to the loss of each text there."""
        gram, key, n, is_target = (pa.chunked_array([c.flatten() for c in bucket[x].chunks]).to_numpy() for x in ("gram", "key", "n", "is_target"))
        order = np.argsort(gram)
        gram, key, n, is_target = gram[order], key[order], n[order], is_target[order]
        begins = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        sizes, is_pair = np.diff(begins, append=len(gram)), (gram & 1) == 1
        texts, place = np.unique(key, return_inverse=True)
        sums = []
        for m, own in (("target", n * is_target), ("background", n)):
            others = np.repeat(np.add.reduceat(own.astype(np.int64), begins), sizes) - own
            loss = np.where(is_pair, models[m].pair_loss(others, np.log), models[m].word_loss(others, np.log))
            sums.append(pa.array(np.bincount(place, weights=n * loss, minlength=len(texts))))
        return pa.table([pa.array(texts), *sums], ["key", "target", "background"])

    packed = rows.mapInArrow(find, "bucket long, gram array<long>, key array<long>, n array<int>, is_target array<boolean>")
    scored = packed.groupBy("bucket").applyInArrow(score, "key long, target double, background double")
    return scored.groupBy("key").agg(*[F.sum(m).alias(m) for m in models])


def loss_difference(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", target_column: str, sample: float = SAMPLE
) -> DataFrame:
    """(id, n_words, target_loss, background_loss, loss_difference) for every row of ``documents``.

    ``target_column`` is true for documents of the target; a null counts as false.
    Losses are in nats per word; texts with a low difference read like the target.
    Null and empty texts and texts of white space have no words and null losses.
    Repeated rows get a result each and count as texts of their own. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    is_target = F.coalesce(F.col(target_column).cast("boolean"), F.lit(False))
    rows = documents.select(
        F.xxhash64(F.col(id_column), text, is_target).alias("key"), text.alias("text"), is_target.alias("is_target"), F.col(id_column).alias("id")
    )
    models = _corpus_models(rows)
    common = _common_grams(rows, sample, models["background"].words)
    by_row = materialize(_common_losses(rows, common, _common_counts(rows, common), models), "common-gram-losses")
    # Equal rows share a key, and their rare grams add up.
    copies = by_row.groupBy("key").agg(F.count("*").alias("copies"))
    rare = _rare_losses(rows, common, models).join(copies, "key").select("key", *[(F.col(m) / F.col("copies")).alias(f"rare_{m}") for m in models])
    losses = {m: (F.col(m) + F.coalesce(f"rare_{m}", F.lit(0.0))) / F.when(F.col("n_words") > 0, F.col("n_words")) for m in models}
    return by_row.join(rare, "key", "left").select(
        F.col("id").alias(id_column), "n_words", *[loss.alias(f"{m}_loss") for m, loss in losses.items()],
        (losses["target"] - losses["background"]).alias("loss_difference"),
    )
