"""Credentials in texts, linked from their parts with Spark expressions only.

Some parts give themselves away: assignments to a password or token, access key
ids, long hexadecimal strings. Others are weak: a random-looking string, a user
name or an address alone is no secret. Weak parts are reported only when parts of
complementary roles (identifier, secret, endpoint) lie within the same scope, a
stretch of SCOPE code points. The parts meet in an interval join over stretches
of text, each of which keeps only its first and last part of every role.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.tables import materialize, text_of

SCOPE = 300
_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# kind: (pattern, role, whether the part counts on its own)
PARTS = {
    "assign": (_ASSIGN, "secret", True),
    "access": (r"AKIA[A-Z0-9]{16,}", "identifier", True),
    "hex": (r"[0-9a-f]{24,}", "secret", True),
    "key": (r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", False),
    "user": (r"""\b(?i:user|username|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", "identifier", False),
    "endpoint": (r"\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]+", "endpoint", False),
}
CERTAIN_KINDS = tuple(kind for kind, (_, _, certain) in PARTS.items() if certain)


def _occurrences(text: Column, kind: str) -> Column:
    """Lengths of the text before each match of a kind, and of each match; null without a match."""
    pattern = F.lit(PARTS[kind][0])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, PARTS[kind][0], -1), F.length)
    # An assignment counts only if it assigns six characters or more.
    counts = (lambda m: F.length(F.regexp_extract(m, _ASSIGN, 2)) >= 6) if kind == "assign" else (lambda m: F.lit(True))
    matches = F.transform(found, lambda m: F.struct(F.length(m).alias("length"), counts(m).alias("counts")))
    return F.when(F.size(found) > 0, F.arrays_zip(gaps.alias("gap"), matches.alias("match")))


def _parts(scanned: DataFrame) -> DataFrame:
    """(row, kind, start, end) of all parts."""
    listed = [
        scanned.select("row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("at", "part")) for kind in PARTS
    ]
    before = Window.partitionBy("row", "kind").orderBy("at")
    length = F.coalesce(F.col("part.match.length"), F.lit(0))
    placed = reduce(DataFrame.union, listed).withColumn("end", F.sum(F.col("part.gap") + length).over(before))
    return placed.where("part.match.counts").select(
        "row", "kind", (F.col("end") - length).cast("int").alias("start"), F.col("end").cast("int")
    )


def _of_kind(values: dict[str, str | bool]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("kind")]


def _supported(parts: DataFrame) -> DataFrame:
    """The weak parts that have parts of complementary roles in their scope."""
    parts = parts.withColumn("role", _of_kind({k: role for k, (_, role, _) in PARTS.items()})).withColumn(
        "stretch", F.floor(F.col("start") / SCOPE)
    )
    held = parts.groupBy("row", "stretch", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where(~F.col("kind").isin(*CERTAIN_KINDS)).select(
        "row", "kind", "start", "end", F.col("role").alias("own_role"),
        F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch"),
    )
    near = weak.join(held, ["row", "stretch"]).where(
        (F.col("role") != F.col("own_role")) & (F.col("last") >= F.col("start") - SCOPE) & (F.col("first") <= F.col("start") + SCOPE)
    )
    roles = near.groupBy("row", "kind", "start", "end").agg(F.collect_set("role").alias("roles"))
    # An address needs both an identifier and a secret, a user name needs a secret, a secret needs either.
    enough = (
        F.when(F.col("kind") == "endpoint", F.size("roles") == 2)
        .when(F.col("kind") == "user", F.array_contains("roles", "secret"))
        .otherwise(F.size("roles") >= 1)
    )
    return roles.where(enough).select("row", "kind", "start", "end")


def credential_spans(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) for every row: spans has kind, start and end (exclusive, in code points), by start, then kind.

    Null and empty texts have no spans; repeated rows and rows without an id get
    a result each. Other columns are ignored.
    """
    text = F.col("text")
    rows = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    scanned = materialize(
        rows.select(F.monotonically_increasing_id().alias("row"), "id", *[_occurrences(text, k).alias(k) for k in PARTS]),
        "credential-parts",
    )
    parts = _parts(scanned)
    spans = parts.where(F.col("kind").isin(*CERTAIN_KINDS)).union(_supported(parts))
    order = _of_kind({kind: i for i, kind in enumerate(PARTS)})
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<kind string, start int, end int>>")
    return scanned.select("row", "id").join(listed, "row", "left").select(
        F.col("id").alias(id_column),
        F.coalesce(F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))), none).alias("spans"),
    )
