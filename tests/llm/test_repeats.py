"""Repeated passages against a plain scan of every string of the corpus."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from pricefold.llm import repeats


def plain(rows, width=100):
    seen, out = set(), set()
    for doc, text in sorted(set((i if i is not None else -1, (t or "").encode()) for i, t in rows), key=lambda r: r[0]):
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - width + 1):
            string = hashlib.blake2b(text[s : s + width], digest_size=12).digest()
            if string in seen:
                gone[s : s + width] = True
            seen.add(string)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.add((doc, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def found(spark, path):
    return {(-1 if r[0] is None else r[0], *r[1:]) for r in repeats.document_repeats(spark, path).collect()}


def test_equals_scanning_every_string(spark, root):
    for folder in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert found(spark, f"{root}/{folder}") == plain(rows)


def test_odd_texts_and_anchors_spread_over_shards(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", 3)
    draw = random.Random(3)
    # Made-up texts: one passage in many settings, periodic text, short, empty and missing ones.
    letters = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passage = letters(130)
    rows = [(i, letters(90) + passage[draw.randrange(20) : 110 + draw.randrange(20)] + letters(90)) for i in range(60)]
    rows += [(70, "a" * 500), (71, "ab" * 300), (72, "a" * 99), (73, None), (74, ""), (None, passage), (75, passage), (75, passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as place", "2 as shard")
    table.write.parquet(f"{scratch}/documents.parquet")
    assert found(spark, scratch) == plain(rows)
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_ranks_tie_exactly_for_equal_strings():
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    rank = repeats.equal_strings(data, 12)
    strings = [data[i : i + 12].tobytes() for i in range(len(data) - 12)]
    assert len(set(zip(strings, rank.tolist()))) == len(set(strings)) == len(set(rank[: len(strings)].tolist()))


def test_many_texts_without_an_id_or_with_one(spark, scratch):
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    # Made-up texts, all different; some later ones repeat a passage of one of them.
    rows = [(None, letters(draw.randrange(300))) for _ in range(5000)] + [(7, letters(draw.randrange(300))) for _ in range(1500)]
    rows += [(8 + i, letters(50) + text[:150] + letters(20)) for i, (_, text) in enumerate(rows[::50])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    assert found(spark, scratch) == plain(rows)
