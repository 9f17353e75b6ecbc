"""Packing, token ids and the training order, against the texts' own ids."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricefold.llm.packing import best_fit, pack, packed_documents, piece_checksums
from pricefold.llm.tokens import encoder
from pricefold.llm.training_order import permuted, training_shards, windows_from

# Made-up texts for these tests: odd spaces, a marker inside a text, none, empty and long ones.
TEXTS = [None, "", " ", "a  b", " lead", "trail ", "line\n two \n x", "x<|endoftext|>y", "same text", "same text", "Größe: 5 µm ok it's", "word " * 5000]


def schema_rows():
    return [(i, text, "other") for i, text in enumerate(TEXTS)] + [(8, "same text", "repeated row"), (None, "no id", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(schema_rows(), "doc_id long, text string, offset string")


@lru_cache
def plain_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_the_plain_tokenizer(root):
    import pyarrow.parquet as pq

    texts = TEXTS + pq.read_table(f"{root}/sf0.001/documents.parquet", columns=["text"]).column("text").to_pylist()
    assert all([*encoder().encode(text).tolist(), 1] == plain_ids(text) for text in texts)


def test_pieces_cover_every_document_once_and_windows_have_no_gaps(docs):
    rows = pack(docs).collect()
    by_window, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        by_window[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for pieces in by_window.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    expected = Counter((i, tuple(plain_ids(text))) for i, text, _ in schema_rows() if i != 8)
    got = Counter()
    for doc, pieces in by_doc.items():
        if doc != 8:
            pieces.sort(key=lambda r: r.start)
            got[doc, tuple(np.frombuffer(b"".join(r.ids for r in pieces), "<u2").tolist())] += 1
    assert got == expected
    assert len(by_doc[8]) == 2


def test_checksums_are_of_32_bit_ids(docs):
    row = piece_checksums(pack(docs)).filter("doc_id = 4").first()
    assert row.ids_crc32 == zlib.crc32(np.array(plain_ids(TEXTS[4]), "<u4").tobytes())


def test_best_fit_takes_the_tightest_window():
    which, offset, n = best_fit(np.array([6, 5, 4, 5, 3, 1]), 10)
    assert n == 3 and which.tolist() == [0, 1, 0, 1, 2, 2] and offset.tolist() == [0, 0, 6, 5, 0, 3]
    sizes = np.random.default_rng(1).integers(1, 11, 2000)
    which, _, n = best_fit(sizes, 10)
    assert np.bincount(which, sizes).max() <= 10 and n <= sizes.sum() / 10 * 1.02 + 1


def test_little_padding_over_the_whole_table(spark, root):
    rows = packed_documents(spark, f"{root}/sf0.01").groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in rows) > 0.97 * 2048 * len(rows)


def test_permutation_is_one_to_one_and_keyed():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(permuted(np.arange(size), size, 5)) == list(range(size))
    assert permuted(np.arange(1000), 1000, 5).tolist() != permuted(np.arange(1000), 1000, 6).tolist()


def test_training_shards_hold_every_window_once_and_resume(docs, spark):
    shards = training_shards(docs, shard_windows=2)
    kept = shards.collect()
    n = sum(r.windows for r in kept)
    assert sorted(r.first_slot for r in kept) == list(range(0, n, 2)) and all(len(r.data) == r.windows * r.stride for r in kept)
    tokens = Counter(np.frombuffer(b"".join(r.data for r in kept), "<u2").tolist())
    expected = Counter(x for _, text, _ in schema_rows() for x in plain_ids(text))
    assert {k: v for k, v in tokens.items() if k} == {k: v for k, v in expected.items() if k}
    assert sorted(r.slot for r in windows_from(shards, 3).collect()) == list(range(3, n))


def test_empty_tables_give_no_rows(docs):
    assert pack(docs.limit(0)).count() == 0 and training_shards(docs.limit(0)).count() == 0
