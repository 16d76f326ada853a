"""Web archives (WARC): writing captures, reading records back and assembling transactions.

A capture of a page is three records: the request, the response (or a revisit,
if the same payload was stored before) and metadata. Request and metadata name
the record they belong to with WARC-Concurrent-To, and the capture is put
together again from these identifiers, wherever its records lie.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equal payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 32_000_000
_END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8_000_000

RECORD_SCHEMA = (
    "record_id string, type string, date string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, headers string, payload binary"
)
_HEADERS = {
    "record_id": "warc-record-id", "type": "warc-type", "date": "warc-date", "target_uri": "warc-target-uri",
    "concurrent_to": "warc-concurrent-to", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}


def _record_id(key: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), key.cast("string"), F.lit(f":{part}>"))


def _record(kind: str, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """The text of one record; fields that are null are left out."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, *, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a capture of every page to gzipped WARC files in the folder ``path``.

    Of pages with equal payloads of LEAST_SHARED_BYTES or more, the one with the
    smallest key is stored as a response and the others as revisits of it. A null
    payload is empty; a null URL is left out; line breaks in URLs become spaces.
    The key becomes part of the record identifiers and is kept in the metadata
    record: pages without one are not written, and a repeated key repeats identifiers.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.regexp_replace(F.col(url).cast("string"), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"),
    ).where("key is not null")
    digest, size = F.sha2("payload", 256), F.octet_length("payload")
    stored = (
        rows.where(size >= LEAST_SHARED_BYTES).groupBy(digest.alias("digest"))
        .agg(F.min("key").alias("first_key"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    linked = rows.withColumn("digest", digest).join(stored, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("first_key") != F.col("key"), F.lit(False))
    )
    response = _record_id(F.col("key"), "response")
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_END)
    )
    labelled = common | {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")), "Content-Type": F.lit("application/http; msgtype=response"),
    }
    beside = common | {"WARC-Concurrent-To": response}
    refers = {"WARC-Profile": F.lit(_REVISIT), "WARC-Refers-To": _record_id(F.col("first_key"), "response")}
    asked = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1"), F.lit(_END))
    records = F.array(
        _record("request", _record_id(F.col("key"), "request"), beside | {"Content-Type": F.lit("application/http; msgtype=request")}, asked),
        F.when(F.col("revisit"), _record("revisit", response, labelled | refers, http)).otherwise(
            _record("response", response, labelled, F.concat(http, F.col("payload")))
        ),
        _record(
            "metadata", _record_id(F.col("key"), "metadata"), beside | {"Content-Type": F.lit("application/warc-fields")},
            F.concat(F.lit("key: "), F.col("key").cast("string"), F.lit("\r\n")),
        ),
    )
    mean = rows.agg(F.avg(size)).first()[0] or 0
    linked.select(F.explode(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", max(3, int(3 * ARCHIVE_BYTES / (mean + 1500)))
    ).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, by their Content-Length."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (body := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:body].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        body += 4
        end = body + int(fields.get("content-length", 0))
        record = {name: fields.get(header) for name, header in _HEADERS.items()}
        split = content.find(b"\r\n\r\n", body, end) if "application/http" in fields.get("content-type", "") else -1
        record["headers"] = content[body:split].decode("utf-8", "replace") if split >= 0 else None
        record["payload"] = content[split + 4 if split >= 0 else body : end]
        yield record
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in a folder, in the columns of RECORD_SCHEMA.

    For HTTP records ``headers`` has the HTTP header and ``payload`` what follows it.
    Each file is held in memory by one task. An empty folder gives no rows.
    """
    fields = [pa.field(name, pa.binary() if name == "payload" else pa.string()) for name in [*_HEADERS, "headers", "payload"]]
    schema = pa.schema(fields)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_archive(content.as_buffer().to_pybytes()):
                    held.append(record)
                    size += len(record["payload"])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, capture (the response or revisit), request and metadata.

    Each nested record has all columns of ``records``. A capture without a request
    or metadata record has null there; of several, that with the smallest
    identifier is taken. Records that repeat an identifier count as one record,
    and requests and metadata of captures that are not there are left out.
    """
    whole = F.struct(*[F.col(c) for c in records.columns])
    beside = records.where("concurrent_to is not null").groupBy(F.col("concurrent_to").alias("record_id")).agg(
        *[F.min_by(whole, F.when(F.col("type") == kind, F.col("record_id"))).alias(kind) for kind in ("request", "metadata")]
    )
    captures = records.where(F.col("type").isin("response", "revisit")).groupBy("record_id").agg(F.first(whole).alias("capture"))
    return captures.join(beside, "record_id", "left")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` with ``original``: for a revisit the capture it refers to, or null if that is not there."""
    originals = captures.select(
        F.col("record_id").alias("_refers_to"), F.struct(*[F.col(c) for c in captures.columns]).alias("original")
    )
    # Captures that refer to nothing get a key of their own each, which spreads them and matches nothing.
    sought = F.coalesce("capture.refers_to", F.concat(F.lit("-"), F.col("record_id")))
    return captures.join(originals, sought == F.col("_refers_to"), "left").drop("_refers_to")
