"""Hard negatives against a plain comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricefold.llm import hard_negatives as hard
from pricefold.llm.top_k import quantized


def plain(rows, k=5, count=3):
    """``rows`` are (id, label, whole-number vector) without nulls or repeated ids."""
    out = set()
    for anchor, label, v in rows:
        if anchor % 50:
            continue
        score = lambda w: sum(a * b for a, b in zip(v, w))
        near = sorted((-score(w), i) for i, other, w in rows if other == label and i != anchor)[:k]
        far = sorted((-score(w), i) for i, other, w in rows if other != label)
        for s, positive in near:
            fits = [(n, i) for n, i in far if 50 * -s <= 100 * -n <= 95 * -s][:count]
            out |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_comparing_every_pair(spark, root, folder, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK", 100)
    table = spark.read.parquet(f"{root}/{folder}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), "label", quantized(F.col("embedding")).alias("vector"))
    rows = [tuple(r) for r in vectors.filter("label is not null and vector is not null").collect()]
    found = list(map(tuple, hard.mine(vectors, F.col("id") % 50 == 0).collect()))
    assert found and len(found) == len(set(found)) and set(found) == plain(rows)


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK", 3)
    monkeypatch.setattr(hard, "ANCHOR_BLOCK", 1)
    good = [(0, 1, [10, 0]), (50, 1, [10]), (100, 2, []), (150, 3, [0, 5]), (1, 1, [9, 9]), (2, 2, [8, 1]), (3, 2, [8, 1]), (4, 2, [5, -9]), (5, 3, [-7, 0]), (6, 1, [-7, 3])]
    bad = [(None, 1, [9]), (7, None, [9]), (8, 2, None), (9, 2, [9, None]), (2, 3, [9, 9]), (0, 1, [10, 0])]
    table = spark.createDataFrame([(*r, "x") for r in good + bad], "id long, label int, vector array<long>, score string").repartition(2)
    for k in (1, 5):
        found = list(map(tuple, hard.mine(table, F.col("id") % 50 == 0, k).collect()))
        assert found and len(found) == len(set(found)) and set(found) == plain(good, k)
    assert hard.mine(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_bounds_hold():
    vectors = np.random.default_rng(3).integers(-300, 300, (200, 6))
    vectors[1], vectors[2], vectors[3] = vectors[0], -vectors[0], 0
    angles, lengths = hard.measured(vectors, hard.directions(vectors))
    for i in (0, 1, 2, 4):
        low, high = hard.score_bounds(angles[i], lengths[i], angles, lengths)
        scores = vectors @ vectors[i]
        assert (low <= scores).all() and (scores <= high).all() and (high < lengths * lengths[i]).any()
