"""Hard negatives against a plain search, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import hard_negatives, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain_negatives(rows, is_anchor):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = np.floor(np.asarray(vector, np.float32).astype(float) * 256).astype(int), label
    out = set()
    for anchor in filter(is_anchor, usable):
        numbers, label = usable[anchor]
        others = sorted((-int(numbers @ v), i, m) for i, (v, m) in usable.items() if i != anchor)
        for positive, positive_id, _ in [x for x in others if x[2] == label][:5]:
            inside = [(n, i) for n, i, m in others if m != label and 50 * -positive <= 100 * -n <= 95 * -positive]
            out |= {(anchor, positive_id, rank + 1, i, -positive, -n) for rank, (n, i) in enumerate(inside[:3])}
    return out


def made_up_rows(count, copies=0, seed=3):
    """Vectors around a few centres, some repeated, some unusable."""
    rng = np.random.default_rng(seed)
    around = rng.normal(size=(6, 12))
    vectors = [((around[rng.integers(6)] + rng.normal(size=12) * 0.3) / 3).astype(np.float32).tolist() for _ in range(count)]
    rows = [(i, v, int(rng.integers(4)), "x") for i, v in enumerate(vectors)]
    rows += [(count + i, vectors[0], i % 3, "copy") for i in range(copies)]
    odd = [(9001, None, 1, None), (9002, [None] * 12, 1, None), (9003, [float("nan")] * 12, 2, None), (9004, vectors[1], None, None), (9005, [0.0] * 12, 1, None), rows[5]]
    return rows + odd


@pytest.mark.parametrize("copies", [0, 300])
def test_equals_a_plain_search(spark, monkeypatch, copies):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "CLUSTER", 5)
    rows = made_up_rows(900, copies)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_a_walk_ends_before_the_list_does():
    rng = np.random.default_rng(1)
    around = np.eye(16)[rng.integers(16, size=20_000)]
    matrix = np.floor((around + rng.normal(size=around.shape) * 0.02) * 256).astype(int)
    ids, labels = np.arange(len(matrix)), np.zeros(len(matrix), int)
    anchors = hard_negatives.Anchors(ids[:64], labels[:64], matrix[:64], np.full((64, 1), -(2**62)), np.full((64, 1), 2**62), True)
    best = hard_negatives.Best(64, 5)
    assert anchors.search(ids, labels, matrix, best) < 0.3 * 64 * len(matrix)
    scores = vector_search.inner_products(matrix, matrix[:64])
    scores[ids[:64], ids[:64]] = -(2**62)
    assert (best.scores == -np.sort(-scores, axis=0)[:5].T).all()


def test_no_vectors_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
