"""Documents that contain test items of a benchmark, up to a few edits.

An item may differ from its copy by a number of edits. Cut into one piece more
than that number, at least one piece must survive unchanged (the pigeonhole
principle), so a document is scanned once for all pieces of all items, and only
around piece hits is the edit distance computed, with Myers' bit-parallel method.
Short items must occur unchanged and as whole words.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

EDIT_SHARE = 0.05
# Items with fewer characters may not be edited.
LEAST_EDITED = 40
# Items that one scan of the documents looks for at most.
ITEMS_PER_SCAN = 20_000

_MATCHES = "array<struct<item_id {kind}, distance int, first_word int, n_words int>>"


def normalise(text: str) -> str:
    """Small letters, with single spaces between words."""
    return " ".join(text.lower().split())


def edit_budget(length: int) -> int:
    return int(EDIT_SHARE * length) if length >= LEAST_EDITED else 0


def is_whole(text: str, begin: int, end: int) -> bool:
    """Whether the part of ``text`` neither begins nor ends within a word."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (begin, end))


def pieces_of(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than its edits allowed, each with its place."""
    n = edit_budget(len(item)) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends.

    Columns of the distance matrix are kept as bits of two integers (Myers 1999).
    """
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    everything, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = everything, 0, len(item)
    best, end = score, 0
    for i, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        grows, shrinks = down | (everything & ~(across | up)), up & across
        score += bool(grows & last) - bool(shrinks & last)
        same |= down
        grows, shrinks = (grows << 1) & everything, (shrinks << 1) & everything
        up, down = shrinks | (everything & ~(same | grows)), grows & same
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Finds items in texts."""

    def __init__(self, items: list[tuple]):
        """``items``: (id, normalised text)."""
        self._items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item) in enumerate(items):
            for start, piece in pieces_of(item):
                places.setdefault(piece, []).append((i, start))
        self._pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self._pieces.add_word(piece, (len(piece), found))
        self._pieces.make_automaton()

    def find(self, text: str) -> list[dict]:
        """Every item that ``text`` contains within its edit budget, once, at its best first match."""
        if not self._items:
            return []
        text = normalise(text)
        begins: dict[int, set[int]] = {}
        for end, (length, found) in self._pieces.iter(text):
            for i, start in found:
                begins.setdefault(i, set()).add(end + 1 - length - start)
        out = []
        for i, starts in sorted(begins.items()):
            name, item = self._items[i]
            budget, best = edit_budget(len(item)), None
            for start in sorted(starts):
                if len(item) < LEAST_EDITED:
                    if is_whole(text, start, start + len(item)):
                        best = 0, start + len(item)
                        break
                    continue
                low = max(0, start - budget)
                distance, end = best_match(item, text[low : max(0, start + len(item) + budget)])
                if distance <= budget and (best is None or distance < best[0]):
                    best = distance, low + end
                if best and best[0] == 0:
                    break
            if best:
                begin = max(0, best[1] - len(item))
                out.append({
                    "item_id": name, "distance": best[0], "first_word": text.count(" ", 0, begin + 1),
                    "n_words": item.count(" ") + 1,
                })
        return out


def with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", item_id: str = "item_id",
    item_text: str = "text", column: str = "benchmark_matches",
) -> DataFrame:
    """``documents`` with a column that lists the benchmark items each text contains.

    An entry has the item's id, the edit distance of its best match, and the
    match's first word and length in words. Case and the kind of white space do
    not count; up to EDIT_SHARE of an item's characters may be edited. Items
    under LEAST_EDITED characters are found only unchanged and as whole words;
    the shortest may occur by chance, which their length in words helps to judge.
    Null and empty items are left out. Repeated items are reported as often as they occur.
    A null or empty text contains nothing. The items are looked for in groups of
    about ITEMS_PER_SCAN, so a benchmark of any size fits the workers' memory. An
    existing column named ``column`` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    groups = -(-items.count() // ITEMS_PER_SCAN)
    kind = dict(items.dtypes)["item_id"]
    result = F.array().cast(_MATCHES.format(kind=kind))
    for group in range(groups):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        texts = [(r.item_id, text) for r in chosen if (text := normalise(r.text))]
        result = F.concat(result, _finder(spark, texts, items.schema["item_id"].dataType)(F.col(text_column).cast("string")))
    return documents.withColumn(column, result)


def without_leaks(documents: DataFrame, benchmark: DataFrame, *, least_words: int = 1, **columns: str) -> DataFrame:
    """``documents`` without those that contain an item of ``benchmark``; takes the options of with_benchmark_matches.

    Items of fewer than ``least_words`` words drop no document.
    """
    column = columns.setdefault("column", "_benchmark_matches")
    return with_benchmark_matches(documents, benchmark, **columns).where(~F.exists(column, lambda m: m.n_words >= least_words)).select(*documents.columns)


def _finder(spark: SparkSession, items: list[tuple], id_type: DataType):
    sent = spark.sparkContext.broadcast(items)
    entry = pa.struct([
        ("item_id", to_arrow_type(id_type)), ("distance", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32())
    ])
    ready: list[ItemFinder] = []

    @F.arrow_udf(_MATCHES.format(kind=id_type.simpleString()))
    def matches(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(ItemFinder(sent.value))
        return pa.array([ready[0].find(t or "") for t in texts.to_pylist()], pa.list_(entry))

    return matches
