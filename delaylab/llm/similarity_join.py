"""Exact Jaccard similarity join of documents over word shingles.

Two documents with a Jaccard similarity of at least ``percent`` must share
shingles near the front of both documents' shingle lists, whatever global order
the lists are sorted by. The join uses that filter under several orders in turn:

1. By hash: every document sends the front of its list through one shuffle, and
   only those that share enough of it with others stay.
2. Rarest first, among the documents left: passages that many documents quote
   move to the end, so a document stays only if most of it occurs elsewhere.
   Documents that share a front shingle fall into one neighbourhood.
3. By two more hashes, inside a neighbourhood: only documents whose fronts meet
   under both, and whose sizes allow the similarity, have their sets compared.

Documents with equal sets are one class from the start, so copies cost nothing.
No pair of documents is ever written out as a row: a neighbourhood is cut into
tiles of bounded size, every two tiles meet in one task, and a task returns at
most one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.components import connected_components
from delaylab.llm.hashing import mix, shingle_sets, slices
from delaylab.llm.tables import materialize, row_key, shared_keys
from delaylab.operators.sizing import broadcast_if_small

# Front shingles beyond the fewest that the filter needs, as a share of the set.
SPARE = 0.1
# Shingles that the documents of one tile hold together, on average.
TILE_SHINGLES = 2_000_000
_ORDERS = (np.uint64(0x6A09E667F3BCC909), np.uint64(0xBB67AE8584CAA73B))


def _class_of(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _needed(n, percent: int):
    """The fewest shingles that a set of n shares with a similar set."""
    return -(-n * percent // 100)


def _spare(n):
    return np.int64(1) + np.floor(SPARE * n).astype(np.int64)


def _front(shingles: np.ndarray, percent: int, order: np.uint64) -> np.ndarray:
    """The shortest front that two similar sets must share a shingle of, under one order."""
    n = len(shingles)
    ranks = mix(shingles ^ order)
    keep = n - _needed(n, percent) + 1
    return shingles[np.argpartition(ranks, keep - 1)[:keep]]


def _sets(batch: pa.RecordBatch, words: int) -> tuple[list, list[np.ndarray]]:
    return batch.column(0), shingle_sets(batch.column(1), words)


def _known_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers and sets of the texts that belong to the row's class; a repeated id may bring others."""
    sets, classes = shingle_sets(batch.column("text"), words), batch.column("class").to_pylist()
    rows = [i for i, (s, c) in enumerate(zip(sets, classes)) if _class_of(s) == c]
    return np.array(rows, dtype=np.int64), [sets[i] for i in rows]


def document_sets(documents: DataFrame, words: int) -> DataFrame:
    """(id, class, n): the size of each document's shingle set; equal sets have equal classes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = _sets(batch, words)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                ["id", "class", "n"],
            )

    kind = dict(documents.dtypes)["id"]
    return documents.mapInArrow(describe, f"id {kind}, class long, n long")


def _fronts(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(shingle, class, enough): each set's extended front in hash order.

    A front longer by s than it must be shares at least s + 1 shingles with that
    of a similar set; ``enough`` is that number for the smallest similar set.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once = {_class_of(s): s for s in _sets(batch, words)[1] if len(s)}
            size = np.array([len(s) for s in once.values()], dtype=np.int64)
            needed = _needed(size, percent)
            keep = np.minimum(size, size - needed + _spare(size))
            fronts = [s[:k] for s, k in zip(once.values(), keep)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *fronts]).view(np.int64)),
                    pa.array(np.repeat(np.fromiter(once, np.int64, len(once)), keep)),
                    pa.array(np.repeat(_spare(needed), keep).astype(np.int32)),
                ],
                ["shingle", "class", "enough"],
            )

    return documents.mapInArrow(send, "shingle long, class long, enough int")


def _with_partners(fronts: DataFrame) -> DataFrame:
    """(class): classes whose front shares enough shingles with others."""
    shared = fronts.join(shared_keys(fronts, "shingle", "class"), "shingle")
    return shared.groupBy("class").agg(F.count("*").alias("met"), F.first("enough").alias("enough")).where("met >= enough").select("class")


def _shingle_rows(documents: DataFrame, words: int) -> DataFrame:
    """(shingle, class, n): all shingles of every set. Expects text and class."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            rows, sets = _known_sets(batch, words)
            size = np.array([len(s) for s in sets], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)),
                    pa.array(np.repeat(batch.column("class").to_numpy()[rows], size)),
                    pa.array(np.repeat(size, size).astype(np.int32)),
                ],
                ["shingle", "class", "n"],
            )

    return documents.select("text", "class").mapInArrow(send, "shingle long, class long, n int")


def _neighbourhoods(shingles: DataFrame, percent: int) -> DataFrame:
    """(class, area): classes whose fronts meet others', rarest shingles first, and where they belong.

    A front leaves out the most frequent shingles, one fewer than similar sets
    must share. Shingles of a single set lead every front and can't meet another.
    """
    held = (
        shingles.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("sets"))
        .where("low < high").select("shingle", "sets")
    )
    most_frequent = Window.partitionBy("class").orderBy(F.desc("sets"), F.desc("shingle"))
    fronts = materialize(
        shingles.join(held, "shingle").withColumn("place", F.row_number().over(most_frequent))
        .where(F.col("place") * 100 >= F.col("n") * percent).select("shingle", "class"),
        "similarity-fronts",
    )
    met = fronts.join(shared_keys(fronts, "shingle", "class"), "shingle").select("class", "hub")
    areas = connected_components(met).select(F.col("node").alias("class"), F.col("root").alias("area"))
    return areas.union(areas.select("area", "area").distinct())


class _Index:
    """Which sets of a tile hold which shingle."""

    def __init__(self, sets: list[np.ndarray]):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values, place = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(place, kind="stable")
        self.owners = owner[order]
        self.begins = np.append(0, np.cumsum(np.bincount(place, minlength=len(values))))
        self.places = np.split(place, np.cumsum([len(s) for s in sets])[:-1])
        self.count = len(sets)

    def overlaps(self, i: int) -> np.ndarray:
        """How many shingles set i shares with each set."""
        p = self.places[i]
        begin, length = self.begins[p], self.begins[p + 1] - self.begins[p]
        at = np.repeat(begin - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
        return np.bincount(self.owners[at], minlength=self.count)


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect whatever similar pairs connect."""
    size = np.array([len(s) for s in sets])
    full = _Index(sets)
    orders = [_Index([_front(s, percent, order) for s in sets]) for order in _ORDERS]
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        possible = (group != group[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        for index in orders:
            if not possible.any():
                break
            possible &= index.overlaps(i) > 0
        if not possible.any():
            continue
        common = full.overlaps(i)
        for j in np.flatnonzero(possible & (100 * common >= percent * (size + size[i] - common))):
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _links(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links between the classes of each area. Expects id, text, class, area, tiles."""

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            rows, sets = _known_sets(batch, words)
            kept = batch.select(["class", "area", "tiles"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "area", "tiles", "shingles"]
            )

    own = F.pmod(F.xxhash64("class"), F.col("tiles"))
    placed = (
        documents.select("text", "class", "area", "tiles")
        .mapInArrow(attach, "class long, area long, tiles long, shingles binary")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("area", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "class", "shingles")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        names = rows["class"].to_numpy()
        links = link_sets(sets, percent) if len(sets) > 1 else []
        return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    return placed.groupBy("area", "i", "j").applyInPandas(compare, "a long, b long")


def similar_documents(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, words: int = 5
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id that can be reached over links, where two
    documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. Every similar pair counts.

    Null or empty texts and texts of white space have no shingles and are linked
    with nothing; a text of fewer than ``words`` words has one shingle, all of it.
    Repeated rows get one result row each. Rows without an id are measured but not
    compared: their component is null. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = rows.where("id is not null")
    members = materialize(document_sets(rows, words), "similarity-sets")
    classes = members.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n").alias("n")).where("id is not null")
    partnered = materialize(_with_partners(_fronts(known, words, percent)).join(classes, "class"), "similarity-partnered")
    shingles = materialize(_shingle_rows(known.join(broadcast_if_small(partnered.select("id", "class")), "id"), words), "similarity-shingles")
    near = materialize(_neighbourhoods(shingles, percent).join(partnered, "class"), "similarity-areas")
    tiles = near.groupBy("area").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles"))
    candidates = materialize(near.join(tiles, "area").select("id", "class", "area", "tiles"), "similarity-tiles")
    chosen = known.join(broadcast_if_small(candidates), "id")
    roots = connected_components(_links(chosen, words, percent)).withColumnRenamed("node", "class")
    linked = classes.join(roots, "class")
    least = linked.union(
        classes.join(roots.select(F.col("root").alias("class")).distinct(), "class").select("class", "id", "n", F.col("class").alias("root"))
    )
    smallest = least.groupBy("root").agg(F.min("id").alias("component_id"))
    of_class = least.join(smallest, "root").select("class", "component_id")
    first = classes.select("class", F.col("id").alias("first_id"))
    return (
        members.join(first, "class", "left").join(of_class, "class", "left")
        .select(
            F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNull() | (F.col("n") == 0), F.col("id"))
            .otherwise(F.coalesce("component_id", "first_id")).alias("component_id"),
        )
    )


def keep_one_of_each(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, words: int = 5) -> DataFrame:
    """``documents`` with one document of each class of similar documents, that with the smallest id.

    Rows without an id take part, and come first. Texts that share an id are
    compared each on its own. Of rows equal in id and text one stays. Texts
    without words are similar to none.
    """
    key = row_key(id_column, text_column)
    found = materialize(
        similar_documents(documents.select(key.alias("key"), F.col(text_column).alias("text")), id_column="key", percent=percent, words=words)
        .select("key", (F.col("key") == F.col("component_id")).alias("is_first")),
        "similar-documents",
    )
    others = found.where("not is_first").select(F.col("key").alias("_other"))
    repeated = found.where("is_first").groupBy(F.col("key").alias("_repeated")).count().where("count > 1").select("_repeated")
    kept = documents.join(broadcast_if_small(others), key == F.col("_other"), "left_anti")
    repeated = broadcast_if_small(materialize(repeated, "repeated-documents"))
    again = kept.join(repeated, key == F.col("_repeated"), "left_semi").withColumn("_key", key).dropDuplicates(["_key"]).drop("_key")
    return kept.join(repeated, key == F.col("_repeated"), "left_anti").union(again)
