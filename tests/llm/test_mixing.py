"""Mixing sources: quotas, targets and the words taken from each document."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pricefold.llm.mixing import apportion, mix_sources, mixed_documents, source_mix, targets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_apportion_equals_seat_by_seat():
    for claims, seats in (([5.0, 3.0, 1.0], 9), ([1.0, 1.0, 1.0], 4), ([0.0, 7.0], 3), ([53.0, 24.0, 23.0], 7), ([0.4, 99.6], 50), ([], 3), ([0.0], 2)):
        held = [0] * len(claims)
        for _ in range(seats if sum(claims) else 0):
            held[max(range(len(claims)), key=lambda i: (claims[i] / (2 * held[i] + 1), -i))] += 1
        assert apportion(claims, seats) == held


def test_targets_are_capped_and_reshared():
    out = targets({"a": 10, "b": 1000, "c": 10, None: 0}, lambda i: 1 + i % 3)
    assert out == {"a": 30.0, "b": 960.0, "c": 30.0, None: 0.0}
    assert targets({}, lambda i: 1) == {}


def test_mix_meets_targets_and_reruns_agree(spark, root):
    for folder in ("sf0.01", "odd"):
        first, again = (sorted(map(tuple, source_mix(spark, f"{root}/{folder}").collect()), key=str) for _ in range(2))
        assert first == again
        docs = spark.read.parquet(f"{root}/{folder}/documents.parquet").collect()
        assert Counter((r[0], r[1]) for r in first) == Counter((d.doc_id, len(WORDS.findall(d.text or ""))) for d in docs)
        taken, wanted = defaultdict(int), {}
        for doc, size, source_size, target, words in first:
            assert 0 <= words <= 3 * size
            taken[source_size] += words
            wanted[source_size] = target
        assert all(abs(taken[s] - t) <= 0.001 * t + 16 for s, t in wanted.items())


def test_mixed_rows_hold_the_words_taken(spark):
    # Made-up documents: odd spaces, no words, no source.
    rows = [(1, " a b\n c  d ", "x", 0), (2, "e f", "y", 1), (3, None, "y", 2), (4, "\t", None, 3), (5, "g " * 50, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = mix_sources(docs, block_words=1)
    out = mixed_documents(docs, mix)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.doc_id] += len(WORDS.findall(r.text))
        assert dict((i, t) for i, t, *_ in rows)[r.doc_id].startswith(r.text)
    assert words == Counter({r.doc_id: r.taken for r in mix.collect() if r.taken})
    assert mix_sources(docs.limit(0)).count() == 0
