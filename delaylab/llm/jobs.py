"""Corpus jobs over stored tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.llm import credentials, personal_data, warc
from delaylab.llm.chunk_dedup import repeated_passages
from delaylab.llm.decontamination import with_benchmark_matches
from delaylab.llm.licenses import fit_license_model, license_notices
from delaylab.llm.loss_difference import loss_difference
from delaylab.llm.packing import pack_documents
from delaylab.llm.quality import judge_quality
from delaylab.llm.similarity_join import similar_documents
from delaylab.llm.tables import materialize
from delaylab.operators.sizing import broadcast_if_small
from delaylab.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _span_report(found: DataFrame, certain: tuple[str, ...]) -> DataFrame:
    """Per document: counts of the certain kinds, a digest of their spans, and all spans."""

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain],
        F.sha2(_listed(of(*certain)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
    )


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and report each capture's payload and record type."""
    path = new_run_dir(spark, "web-archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path, key="page_id", url="url", payload="html")
    records = warc.read_archives(spark, path)
    measured = records.select(
        "record_id", "type", "concurrent_to", "refers_to", "payload_digest",
        F.when(F.col("type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"key: (\d+)", 1).cast("long")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("sha256"),
    )
    captures = warc.resolve_revisits(warc.assemble_captures(materialize(measured, "web-records")))
    payload = F.coalesce("original.capture", "capture")
    return captures.select(
        F.col("metadata.page_id").alias("page_id"), payload.payload_bytes.alias("payload_bytes"), payload.sha256.alias("payload_digest"),
        F.col("capture.type").alias("record_type"), F.col("original.metadata.page_id").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text counts, estimated quality and whether it is kept."""
    return judge_quality(_table(spark, data_dir, "documents"))


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's credentials: counts by kind, a digest of the certain spans, and all spans."""
    found = credentials.credential_spans(_table(spark, data_dir, "documents")).withColumnRenamed("spans", "found")
    return _span_report(found, credentials.CERTAIN_KINDS)


def target_loss_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like all documents."""
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("is_target")).distinct()
    documents = _table(spark, data_dir, "documents").join(broadcast_if_small(good), "doc_id", "left")
    return loss_difference(documents, target_column="is_target")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, one row per paragraph."""
    documents = _table(spark, data_dir, "documents")
    return license_notices(documents, fit_license_model(documents))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that occurred in an earlier document, with that document."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts by kind, a digest of the certain spans, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data_spans(F.col("text")).alias("found"))
    return _span_report(found, personal_data.CERTAIN_KINDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece, with a checksum of its token ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context_length", "step_id"
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, up to a few edits: one row per document and item."""
    marked = with_benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("benchmark_matches").alias("match")).select("doc_id", "match.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(_table(spark, data_dir, "documents"), percent=80, words=5)
