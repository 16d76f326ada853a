"""Passages that repeat across documents, found with content-defined chunking.

A gear rolling hash over the last 16 bytes decides where a text is cut, so the
cuts depend on the words around them and not on their position: text inserted
earlier moves the chunks but does not change them. Chunks with equal digests are
duplicates of their first occurrence, and runs of duplicate chunks that follow
each other are repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.hashing import SPACE, mix, slices, text_bytes

# One in so many positions ends a chunk, and no chunk but a text's last is shorter than LEAST_BYTES.
MEAN_GAP = 32
LEAST_BYTES = 12
LEAST_WORDS = 14
_PIECE = 1 << 20
_REACH = 16
_GEAR = mix(np.arange(1000, 1256, dtype=np.uint64)).astype(np.uint32)


def _may_cut(data: np.ndarray) -> np.ndarray:
    """Positions after which the gear hash of the last bytes allows a cut."""
    found = []
    for a in range(0, len(data), _PIECE):
        low = max(0, a - _REACH)
        h = _GEAR[data[low : a + _PIECE]]
        width = 1
        while width < _REACH:  # h covers 1, 2, 4, ... bytes: each step adds the hash of the bytes before
            longer = h.copy()
            longer[width:] += h[:-width] << np.uint32(width)
            h, width = longer, 2 * width
        at = np.flatnonzero((h >> np.uint32(10)) % np.uint32(MEAN_GAP) == 0) + low + 1
        found.append(at[at > a])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunk_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the chunks of consecutive texts end, every text's end included; no character is cut."""
    cuts = _may_cut(data)
    cuts = cuts[cuts < len(data)]
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    out: list[int] = []
    k, all_cuts = 0, cuts.tolist()
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        last = begin
        while k < len(all_cuts) and all_cuts[k] < end:
            if all_cuts[k] - last >= LEAST_BYTES:
                last = all_cuts[k]
                out.append(last)
            k += 1
        if end > begin:
            out.append(end)
    return np.array(out, dtype=np.int64)


def document_chunks(documents: DataFrame) -> DataFrame:
    """(id, start, end, words, digest) of every chunk of ``documents`` (id, text), in code points."""
    kind = dict(documents.dtypes)["id"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, ends = text_bytes(batch.column(1))
            to = chunk_ends(data, ends)
            if not len(to):
                continue
            since = np.append(0, to[:-1])
            raw = data.tobytes()
            digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(since.tolist(), to.tolist())), np.uint64, len(to))
            owner = np.searchsorted(ends, since, side="right") - 1
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
            space = SPACE[data]
            word = ~space
            word[1:] &= space[:-1]
            word[since] |= ~space[since] & np.isin(since, ends)
            words = np.append(0, np.cumsum(word, dtype=np.int64))
            zero = characters[ends[owner]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner)), pa.array((characters[since] - zero).astype(np.int32)),
                    pa.array((characters[to] - zero).astype(np.int32)), pa.array((words[to] - words[since]).astype(np.int32)),
                    pa.array(digests.view(np.int64)),
                ],
                ["id", "start", "end", "words", "digest"],
            )

    return documents.mapInArrow(split, f"id {kind}, start int, end int, words int, digest long")


def repeated_passages(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of LEAST_WORDS words or more that occurred before: id, start, end (exclusive, in code
    points), n_words, and first_id, the document where the passage's first chunk occurred first.

    "Before" means in a document with a smaller id or earlier in the same one, so
    one copy of every passage is left alone. A passage's edges are found to within a chunk.
    Null and empty texts and rows without an id have no passages. Rows that repeat
    an id count as one text if equal. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    chunks = document_chunks(rows)
    first = (
        chunks.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    again = chunks.join(first, "digest").where(F.struct("id", "start") > F.col("first")).select(
        "id", "start", "end", "words", F.col("first.id").alias("first_id")
    ).distinct()
    in_order = Window.partitionBy("id").orderBy("start", "end")
    runs = again.withColumn("opens", (F.coalesce(F.lag("end").over(in_order), F.lit(-1)) < F.col("start")).cast("int")).withColumn(
        "run", F.sum("opens").over(in_order)
    )
    return (
        runs.groupBy("id", "run").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
            F.min_by("first_id", "start").alias("first_id"),
        )
        .where(F.col("n_words") >= LEAST_WORDS)
        .select(F.col("id").alias(id_column), "start", "end", "n_words", F.col("first_id"))
    )


def without_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut out of the texts; columns and all other rows stay."""
    spans = repeated_passages(documents, id_column=id_column, text_column=text_column).groupBy(id_column).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cut")
    )
    text = F.col(text_column).cast("string")
    kept = F.aggregate(
        "_cut", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda so_far, cut: F.struct(
            F.concat(so_far.text, F.substring(text, so_far["at"] + 1, cut.start - so_far["at"])).alias("text"), cut.end.alias("at")
        ),
        lambda done: F.concat(done.text, F.substring(text, done["at"] + 1, F.length(text))),
    )
    joined = documents.join(spans, id_column, "left")
    return joined.withColumn(text_column, F.when(F.col("_cut").isNull(), text).otherwise(kept)).select(*documents.columns)
