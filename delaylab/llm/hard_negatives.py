"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products, found without multiplying vectors. Components
are cut into bit planes, and eight neighbouring bits of a plane form a byte. For each anchor
and each group of eight dimensions a table holds the sums of all 256 subsets of the anchor's
eight components, so a byte looks up what its bits add to the score. Shifting and adding the
planes gives the full score (the method of the Four Russians).

Anchors are compared with all rows. A task holds a band of anchors and reads a slice of the rows,
block by block. It leaves only each anchor's best rows, and Spark ranks these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.tables import materialize

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 64
# Anchors that a task holds at most (about), and blocks of rows that it reads.
BAND_ANCHORS = 8192
SLICE_BLOCKS = 4
_ROWS_AT_ONCE = 512  # so that scores and looked-up sums stay in the processor's cache
_GROUP = 8
# Components of larger size have no place here: their products might not fit 64 bits.
LARGEST = 1 << 24
_NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``sums[group, byte, anchor]``: the sum of the anchor's components whose bits are set in the byte."""
    dimensions, count = anchors.shape[1], len(anchors)
    groups = np.zeros((-(-dimensions // _GROUP) * _GROUP, count), dtype=np.int64)
    groups[:dimensions] = anchors.T
    sums = np.zeros((len(groups) // _GROUP, 1 << _GROUP, count), dtype=np.int64)
    for bit in range(_GROUP):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[bit::_GROUP, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``planes[bit, group, row]``: bytes of the vectors' two's complement bits, lowest plane first."""
    bits = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    planes = [np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T for bit in range(bits)]
    return np.stack(planes)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``scores[row, anchor]``: the exact inner products. Dimensions that one side lacks count as 0."""
    groups, (bits, _, rows) = min(len(sums), planes.shape[1]), planes.shape
    largest = int(np.abs(sums).max(initial=0)) * groups << bits
    sums = sums.astype(np.int32) if largest < 1 << 31 else sums
    out = np.zeros((rows, sums.shape[2]), dtype=sums.dtype)
    for at in range(0, rows, _ROWS_AT_ONCE):
        total, part = out[at : at + _ROWS_AT_ONCE], planes[:, :, at : at + _ROWS_AT_ONCE]
        for bit in reversed(range(bits)):
            total <<= 1
            for group in range(groups):
                found = sums[group].take(part[bit, group], axis=0)
                if bit == bits - 1:  # the highest plane holds the sign
                    total -= found
                else:
                    total += found
    return out


def _first(columns: np.ndarray, ids: np.ndarray, values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each column's ``count`` highest values are, ties by smaller id, and their ranks from 0."""
    order = np.lexsort((ids, -values, columns))
    columns = columns[order]
    rank = np.arange(len(columns)) - np.searchsorted(columns, columns)
    return order[rank < count], rank[rank < count]


class _Best:
    """The ``count`` highest-scoring rows so far of each of some anchors, which are numbered ``columns``."""

    def __init__(self, anchors: int, count: int):
        self.count, self.least = count, np.full(anchors, _NONE)  # what a further row must score
        self.columns = self.ids = self.scores = np.zeros(0, dtype=np.int64)

    def add(self, found: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        allowed = allowed & (found >= self.least)
        if np.count_nonzero(allowed) > 8 * self.count * found.shape[1] and len(found) > self.count:
            kept = np.where(allowed, found, _NONE)
            allowed &= kept >= np.partition(kept, -self.count, axis=0)[-self.count]
        row, column = np.nonzero(allowed)
        if len(row):
            columns, ids = np.concatenate([self.columns, column]), np.concatenate([self.ids, ids[row]])
            scored = np.concatenate([self.scores, found[row, column].astype(np.int64)])
            first, rank = _first(columns, ids, scored, self.count)
            self.columns, self.ids, self.scores = columns[first], ids[first], scored[first]
            last = rank == self.count - 1
            self.least[self.columns[last]] = self.scores[last]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of integers as rows, short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            ids, labels, vectors = batch.slice(at, BLOCK_ROWS).columns
            planes = bit_planes(_matrix(vectors))
            yield pa.RecordBatch.from_pylist([
                {"ids": ids.to_numpy().tobytes(), "labels": labels.to_numpy().tobytes(), "planes": planes.tobytes(), "bits": len(planes)}
            ])


def _rows_of(pair: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(pair["ids"], dtype=np.int64)
    planes = np.frombuffer(pair["planes"], dtype=np.uint8).reshape(pair["bits"], -1, len(ids))
    return ids, np.frombuffer(pair["labels"], dtype=np.int64), planes


def _anchors_of(anchors: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(pa.array([a["vector"] for a in anchors], pa.list_(pa.int64())))
    return np.array([a["id"] for a in anchors]), np.array([a["label"] for a in anchors]), vectors


class _Positives:
    """The best rows of their own label for a block of anchors."""

    def __init__(self, anchors: list[dict], count: int):
        self.ids, self.labels, self.vectors = _anchors_of(anchors)
        self.best = _Best(len(anchors), count)

    def add(self, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> None:
        same = np.flatnonzero(np.isin(labels, self.labels))
        ids, labels = ids[same], labels[same]
        found = scores(subset_sums(self.vectors), planes[:, :, same])
        self.best.add(found, (labels[:, None] == self.labels) & (ids[:, None] != self.ids), ids)

    def found(self) -> Iterator[pa.RecordBatch]:
        best = self.best
        yield pa.RecordBatch.from_pydict({"anchor_id": self.ids[best.columns], "positive_id": best.ids, "positive_score": best.scores})


class _Negatives:
    """The best rows of other labels for each positive of a block of anchors."""

    def __init__(self, anchors: list[dict], count: int, least_percent: int):
        self.ids, self.labels, self.vectors = _anchors_of(anchors)
        self.ranks = []
        for k in range(max(len(a["positives"]) for a in anchors)):
            held = np.array([k < len(a["positives"]) for a in anchors])
            positives = [a["positives"][min(k, len(a["positives"]) - 1)] for a in anchors]
            ids, highest = (np.array([p[name] for p in positives]) for name in ("positive_id", "positive_score"))
            self.ranks.append((held, ids, highest, -(-least_percent * highest // 100), _Best(len(anchors), count)))

    def add(self, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> None:
        found, other = scores(subset_sums(self.vectors), planes), labels[:, None] != self.labels
        for held, _, highest, least, best in self.ranks:
            best.add(found, other & held & (found >= least) & (found <= highest), ids)

    def found(self) -> Iterator[pa.RecordBatch]:
        for _, positive_ids, highest, _, best in self.ranks:
            yield pa.RecordBatch.from_pydict({
                "anchor_id": self.ids[best.columns], "positive_id": positive_ids[best.columns], "negative_id": best.ids,
                "positive_score": highest[best.columns], "negative_score": best.scores,
            })


def _compared(kind: type, *settings: int):
    """mapInArrow body: a task's blocks of anchors come first, then each block of rows is compared with all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = []
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                if block["anchors"] is not None:
                    anchors.append(kind(block["anchors"], *settings))
                    continue
                rows = _rows_of(block)
                for a in anchors:
                    a.add(*rows)
        for a in anchors:
            yield from a.found()

    return run


def _with_all_rows(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every band of anchors beside every slice of the blocks of rows, each pair in a partition of its own, anchors first.

    A block of rows is sent once for each band, not for each block of anchors.
    """
    bands = max(math.ceil(anchors.count() / BAND_ANCHORS), 1)
    slices = max(math.ceil(rows.count() / SLICE_BLOCKS), 1)

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    number = F.row_number().over(Window.partitionBy("band").orderBy("label", "id")) - 1
    blocks = (
        anchors.withColumn("band", F.pmod(F.xxhash64("id"), F.lit(bands)).cast("int")).withColumn("block", F.floor(number / BLOCK_ANCHORS))
        .groupBy("band", "block").agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        .select("band", all_of(slices).alias("slice"), "anchors")
    )
    slice_of = F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int")
    beside = rows.select(all_of(bands).alias("band"), slice_of.alias("slice"), *rows.columns)
    together = blocks.unionByName(beside, allowMissingColumns=True)
    together = together.repartitionById(bands * slices, F.col("band") * slices + F.col("slice"))
    return together.sortWithinPartitions(F.col("anchors").isNull()).drop("band", "slice")


def _ranked(found: DataFrame, group: list[str], of: str, count: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc(f"{of}_score"), f"{of}_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranks from 1.

    A component x counts as ``floor(scale * x)``, and a score is the inner product of two rows.
    An anchor's positives are its ``positives`` highest-scoring other rows of its label. For each
    of them, the ``negatives`` highest-scoring rows of other labels are returned whose scores
    are at least ``least_percent`` of the positive's and at most equal to it. Ties go to the
    smaller id. ``is_anchor`` is a condition on the columns of ``vectors``.

    Rows without an id, label or vector, and those with a null, non-finite or huge component
    (over 2 ** 24 once scaled), take no part. Ids and labels are integers. Rows that share an id
    count as one, the least by label, then by vector. Shorter vectors are filled up with zeros.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = (
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
        .select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
            F.transform(scaled, lambda x: F.floor(x)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    )
    rows = materialize(rows, "labelled-vectors")
    blocks = rows.select("id", "label", "vector").mapInArrow(_row_blocks, "ids binary, labels binary, planes binary, bits long")
    blocks = materialize(blocks, "bit-planes")
    anchors = rows.where("is_anchor").drop("is_anchor")

    found = _with_all_rows(anchors, blocks).mapInArrow(_compared(_Positives, positives), "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
    with_positives = anchors.join(best.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "id")
    found = _with_all_rows(materialize(with_positives, "anchors-with-positives"), blocks).mapInArrow(
        _compared(_Negatives, negatives, least_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
