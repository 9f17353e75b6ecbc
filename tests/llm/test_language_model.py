"""Language-model scores against counts made one token at a time."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricefold.llm import language_model as lm


def plain(rows):
    """(doc_id, tokens, known, base score, score) of every (doc_id, text, learned), and the training tokens."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for _, text, _ in rows]
    learned = [tokens for tokens, row in zip(texts, rows) if row[2]]
    seen = Counter(t for tokens in learned for t in tokens)
    pairs = Counter(pair for tokens in learned for pair in zip(["", *tokens], tokens))
    before = seen + Counter({"": len(learned)})
    n, whole = sum(seen.values()), sum(seen.values()) + len(seen) + 1
    out = []
    for (doc_id, *_), tokens in zip(rows, texts):
        base = [(seen[t] + 1) / whole for t in tokens]
        mixed = [(pairs[a, b] + lm.PRIOR_TOKENS * p) / (before[a] + lm.PRIOR_TOKENS) for a, b, p in zip(["", *tokens], tokens, base)]
        out.append((doc_id, len(tokens), sum(t in seen for t in tokens), sum(map(math.log10, base)), sum(map(math.log10, mixed))))
    return out, n


def check(got, want):
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[3]))
    got, want = order(map(tuple, got)), order(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3]
        assert a[3] == pytest.approx(b[3], rel=1e-9) and a[4] == pytest.approx(b[4], rel=2e-4)


def test_equals_counting_token_by_token(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet")
    rows = [(r.doc_id, r.text, crc32(str(r.doc_id).encode()) % 7 != 2) for r in docs.select("doc_id", "text").collect()]
    got = lm.document_language_scores(spark, f"{root}/odd").collect()
    want, trained = plain(rows)
    check([(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in got], want)
    assert {r.train_tokens for r in got} == {trained}
    new = [r for r in got if r.held_out]
    assert {r.doc_id for r in new} == {i for i, _, learned in rows if not learned}
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_odd_texts_small_slices_and_a_very_common_word(spark, monkeypatch):
    monkeypatch.setattr(lm, "SLICE_TOKENS", 50)
    common = " ".join(f"the w{i}" for i in range(3000))
    rows = [(1, None, True), (2, "", True), (3, "One one\ttwo", True), (3, "One one\ttwo", True), (None, "two one", False), (5, common, True),
            (6, "the w1 the new", False), (7, "  ", False), (8, "Ünï ünï", True)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, learned boolean, words string").repartition(3)
    want, trained = plain(rows)
    scores, n = lm.language_scores(docs, F.col("learned"))
    assert n == trained
    check(scores.collect(), want)
    untaught, n = lm.language_scores(docs, F.lit(False))
    assert n == 0 and untaught.count() == len(rows)
    assert lm.language_scores(docs.limit(0), F.col("learned"))[0].count() == 0


def test_rising_numbers_are_read_back():
    values = np.sort(np.random.default_rng(1).integers(0, 10**6, 5000))
    packed = lm.EliasFano(values)
    assert (packed[np.arange(5000)] == values).all()
    assert (lm.EliasFano(np.zeros(3, np.int64))[np.arange(3)] == 0).all()
