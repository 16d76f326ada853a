"""Web archives: exact round trips of made-up pages."""

import gzip

from pyspark.sql import functions as F

from delaylab.llm import warc
from delaylab.session import new_run_dir


def _read(spark, pages):
    path = new_run_dir(spark, "test-archives")
    warc.write_archives(pages, path, key="page", url="address", payload="body")
    return warc.read_archives(spark, path)


def test_captures_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    pages = [(3, "http://a/", long), (1, "http://b/\r\nX: y", "short"), (2, None, "short"), (5, "http://c/", long), (4, "u", None), (None, "u", "x"), (6, "v", "z" * 3_000_000)]
    records = _read(spark, spark.createDataFrame(pages, "page long, address string, body string"))
    captures = warc.resolve_revisits(warc.assemble_captures(records)).collect()
    found = {
        int(bytes(r.metadata.payload).decode().split()[1]): (
            r.capture.type, bytes((r.original or r).capture.payload).decode(), r.request.target_uri, r.original and r.original.record_id
        ) for r in captures
    }
    assert found == {
        1: ("response", "short", "http://b/ X: y", None), 2: ("response", "short", None, None), 3: ("response", long, "http://a/", None),
        4: ("response", "", "u", None), 5: ("revisit", long, "http://c/", "<urn:capture:3:response>"), 6: ("response", "z" * 3_000_000, "v", None),
    }


def test_no_pages(spark):
    assert warc.assemble_captures(_read(spark, spark.createDataFrame([], "page long, address string, body string"))).count() == 0


def test_missing_parts_and_gzip(spark):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["payload"] for r in warc.parse_archive(gzip.compress(record) + gzip.compress(record))] == [b"abc"] * 2
    rows = spark.createDataFrame([("<a>", "response", None), ("<a>", "response", None), ("<m>", "metadata", "<gone>")], "record_id string, type string, concurrent_to string")
    only = warc.assemble_captures(rows).select("record_id", F.col("request").isNull().alias("none")).collect()
    assert [tuple(r) for r in only] == [("<a>", True)]
