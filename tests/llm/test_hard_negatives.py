"""Hard negatives against plain matrix products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylab.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, id string, slice int, planes string, anchors int"


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, None, 3) for row in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("dimensions, size", [(1, 3), (8, 127), (13, 255), (64, 1 << 24)])
def test_scores_equal_inner_products(dimensions, size):
    r = np.random.default_rng(dimensions)
    anchors, rows = r.integers(-size, size, (9, dimensions), endpoint=True), r.integers(-size, size, (1500, dimensions), endpoint=True)
    assert np.array_equal(hn.scores(hn.subset_sums(anchors), hn.bit_planes(rows)), rows @ anchors.T)


def _expected(rows, step, positives=5, negatives=5):
    usable = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels = np.array([u[0] for u in usable]), np.array([u[1] for u in usable])
    vectors = np.floor(256 * np.array([u[2] for u in usable], dtype=np.float32).astype(float)).astype(int)
    out = []
    for k in np.flatnonzero(ids % step == 0):
        score = vectors @ vectors[k]
        order = [j for j in np.lexsort((ids, -score)) if j != k]
        for p in [j for j in order if labels[j] == labels[k]][:positives]:
            near = [j for j in order if labels[j] != labels[k] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out += [(ids[k], ids[p], n + 1, ids[j], score[p], score[j]) for n, j in enumerate(near[:negatives])]
    return sorted(tuple(int(x) for x in row) for row in out)


def test_matches_plain_products_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    r = np.random.default_rng(3)
    # Coarse values, so that many scores are equal.
    rows = [(i, int(r.integers(0, 3)), (r.integers(-3, 4, 10) / 8).tolist()) for i in range(1500)]
    rows += [(1501, None, [0.1] * 10), (1502, 1, None), (1510, 1, [None] + [0.1] * 9), (1520, 2, [float("nan")] * 10), (1530, 2, [float("inf")] * 10)]
    rows += [(1540, 99, [0.5] * 10)]  # the only one of its label
    found = hn.hard_negatives(_frame(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row) for row in found.collect()) == _expected(rows, 10)


def test_rows_reach_a_task_once_for_all_its_anchors(spark, monkeypatch):
    for name, value in {"BLOCK_ANCHORS": 2, "BAND_ANCHORS": 40, "SLICE_BLOCKS": 2, "BLOCK_ROWS": 50}.items():
        monkeypatch.setattr(hn, name, value)
    sent = []
    monkeypatch.setattr(hn, "_with_all_rows", lambda *frames, whole=hn._with_all_rows: sent.append((frames[1], whole(*frames))) or sent[-1][1])
    r = np.random.default_rng(5)
    rows = [(i, int(r.integers(0, 3)), (r.integers(-3, 4, 6) / 8).tolist()) for i in range(600)]
    found = hn.hard_negatives(_frame(spark, rows), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(row) for row in found.collect()) == _expected(rows, 5)
    for blocks, together in sent:  # 120 anchors are three bands
        assert together.where("planes is not null").count() == 3 * blocks.count()


def test_repeated_rows_count_once_and_short_vectors_are_filled_up(spark):
    rows = [(0, 1, [1.0, 1.0]), (0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [0.9, 0.0]), (2, 2, [0.9, 0.0]), (None, 2, [1.0])]
    found = hn.hard_negatives(_frame(spark, rows), F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 65536, 58880)]


def test_empty_table(spark):
    assert hn.hard_negatives(_frame(spark, []), F.lit(True)).count() == 0
