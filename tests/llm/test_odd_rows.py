"""Every operator gives its defined result for empty tables and odd rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delaylab.llm import chunk_dedup, credentials, decontamination, licenses, loss_difference, packing, personal_data, quality, similarity_join
from tests.llm.rows import SCHEMA, frame, odd_frame, odd_texts, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _losses(documents):
    return loss_difference.loss_difference(documents.withColumn("good", F.col("doc_id") > 5), target_column="good")


def _licenses(documents):
    return licenses.license_notices(documents, licenses.fit_license_model(documents))


def _leaks(documents):
    items = documents.sparkSession.createDataFrame([(1, prose(8, 60)), (2, None), (3, "")], "item_id int, text string")
    return decontamination.with_benchmark_matches(documents, items)


# Operator, and how many of the 11 odd rows it returns a row for; None where it returns findings.
ONE_ROW_EACH = [
    similarity_join.similar_documents, quality.judge_quality, credentials.credential_spans, _losses, _leaks, personal_data.mask_personal_data,
    chunk_dedup.without_repeats,
]
FINDINGS = [chunk_dedup.repeated_passages, _licenses, lambda d: packing.pack_documents(d, TOKENIZER)]


@pytest.mark.parametrize("operator", ONE_ROW_EACH + FINDINGS)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("operator", ONE_ROW_EACH)
def test_odd_rows_get_a_row_each(spark, operator):
    assert operator(odd_frame(spark)).count() == 11


@pytest.mark.parametrize("operator", FINDINGS)
def test_odd_rows_do_not_break_findings(spark, operator):
    operator(odd_frame(spark)).collect()


def test_filters_tell_rows_apart_that_share_an_id(spark):
    junk, good = "# $ % & " * 30, prose(20, 80)
    documents = odd_frame(spark).union(frame(spark, {6: junk})).union(frame(spark, {4: good})).union(frame(spark, {None: good}))
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    texts = odd_texts()
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        {(6, texts[6]): 1, (8, texts[8]): 2, (None, prose(9, 50)): 1, (4, good): 1, (None, good): 1}
    )
    one = similarity_join.keep_one_of_each(documents)
    assert one.columns == documents.columns
    left = Counter((r.doc_id, r.text) for r in one.collect())
    assert max(left.values()) == 1 and len(left) == 12
    assert (None, good) in left and (4, good) not in left and (4, "one") in left and (6, junk) in left
