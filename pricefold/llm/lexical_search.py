"""Rank documents for search texts exactly, with bit-sliced signatures in front of the scoring.

A block of documents becomes a table of bitmaps: one row for each slot that terms hash to, one bit a
document, in three levels that tell how often the slot was hit. They never understate how
often a document has a term, so their weighted sums bound its score from above. Only documents that this bound
cannot exclude from the best ones so far are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.llm.textblocks import TextBlock, mix, owners
from pricefold.session import new_table_path
from pricefold.sources.arrow import byte_slices
from pricefold.sources.store import append

SLOTS = 2048
BLOCK_DOCS = 1024
SLICE_BYTES = 2 << 20
# A bitmap's level tells that a slot was hit at least so often.
LEVELS = (1, 2, 4)
# Search texts answered in one pass over the documents, by their size.
PASS_BYTES = 4 << 20
RANKED = "item_id long, rank int, doc_id long, score long"

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term (a run of digits and letters) and where each text's terms begin."""
    starts, ends = block.runs(_IN_TERM[block.data])
    return mix(block.hashes(starts, ends)), np.searchsorted(starts, block.offsets)


def places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each hash in the sorted vocabulary, -1 where it is not in it."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


@dataclass
class Corpus:
    """Documents with a term, all their terms, and how many documents hold each term of the vocabulary."""

    docs: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)

    def lengths(self, n: np.ndarray) -> np.ndarray:
        """A document's length against the average, in hundredths, of which three quarters count."""
        return 25 + 75 * n.astype(np.int64) * self.docs // max(self.terms, 1)


def gain(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term is worth that occurs so often; it grows with ``times`` and levels off."""
    return 10**9 * times // (1000 * times + 8 * length)


def corpus_counts(texts: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Counts over all documents; a task adds up its own, so at most one row a term reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 2, np.int64)
        for part in byte_slices(batches, limit=SLICE_BYTES):
            hashes, first = terms(TextBlock(part.column("text"), lower=True))
            at = places(vocabulary, hashes)
            held = np.unique((owners(first) * len(vocabulary) + at)[at >= 0])
            n[:-2] += np.bincount(held % len(vocabulary), minlength=len(vocabulary))
            n[-2:] += np.count_nonzero(np.diff(first)), len(hashes)
        yield pa.record_batch([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["term", "n"])

    table = texts.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 2, np.int64)
    n[table.column("term").to_numpy()] = table.column("n").to_numpy()
    return Corpus(int(n[-2]), int(n[-1]), n[:-2])


def slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each term."""
    return (hashes % np.uint64(SLOTS)).astype(np.int64), ((hashes >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bitmaps by level and slot, a bit for each document."""
    docs = len(first) - 1
    one, other = slots(hashes)
    owner = owners(first)
    hits = np.bincount(np.concatenate([one, other[other != one]]) * docs + np.concatenate([owner, owner[other != one]]), minlength=SLOTS * docs)
    hits = hits.reshape(SLOTS, docs)
    return np.stack([np.packbits(hits >= level, axis=1) for level in LEVELS])


@dataclass
class TermCounts:
    """How often each document of a block has each term of the vocabulary, by document."""

    terms: np.ndarray
    times: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, vocabulary: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> TermCounts:
        at = places(vocabulary, hashes)
        held, times = np.unique((owners(first) * len(vocabulary) + at)[at >= 0], return_counts=True)
        return cls(held % len(vocabulary), times, np.searchsorted(held, np.arange(len(first)) * len(vocabulary)))


class Asked:
    """One search text, its terms by their place in the vocabulary, and its best documents so far."""

    def __init__(self, terms: np.ndarray, hashes: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, weights, k
        self.slots = slots(hashes)
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def bounds(self, bitmaps: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Most that each document can score: weights of the terms that seem present, level by level."""
        present = np.unpackbits(bitmaps[:, self.slots[0]] & bitmaps[:, self.slots[1]], axis=2, count=steps.shape[1])
        return (np.matmul(self.weights.astype(np.float64), present).astype(np.int64) * steps).sum(axis=0)

    def score(self, docs: np.ndarray, held: TermCounts, length: np.ndarray) -> np.ndarray:
        """Exact scores of some documents of a block."""
        n = held.first[docs + 1] - held.first[docs]
        owner = np.repeat(np.arange(len(docs)), n)
        own = np.arange(len(owner)) + np.repeat(held.first[docs] - (np.cumsum(n) - n), n)
        at = places(self.terms, held.terms[own])
        times = np.zeros((len(docs), len(self.terms)), np.int64)
        times[owner[at >= 0], at[at >= 0]] = held.times[own[at >= 0]]
        return gain(times, length[docs][:, None]) @ self.weights

    def keep(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


def best_documents(docs: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """The k best documents that each task finds for each item, as item_id, doc_id and score; None if no item has a term."""
    hashes, first = terms(TextBlock(items.column("text").combine_chunks(), lower=True))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return None
    corpus = corpus_counts(docs, vocabulary)
    weights = corpus.weights()
    wanted = []
    for item_id, a, b in zip(items.column("item_id").to_pylist(), first, first[1:]):
        own, repeats = np.unique(places(vocabulary, hashes[a:b]), return_counts=True)
        known = corpus.holding[own] > 0
        if known.any():
            wanted.append((item_id, own[known], (weights[own] * repeats)[known]))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, wanted))  # bounded by PASS_BYTES

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, wanted = shared.value
        asked = [Asked(terms, vocabulary[terms], weights, k) for _, terms, weights in wanted]
        for part in byte_slices(batches, limit=SLICE_BYTES):
            for a in range(0, part.num_rows, BLOCK_DOCS):
                rows = part.slice(a, BLOCK_DOCS)
                ids = rows.column("doc_id").to_numpy()
                hashes, first = terms(TextBlock(rows.column("text"), lower=True))
                n = np.diff(first)
                length, bitmaps, held = corpus.lengths(n), signatures(hashes, first), TermCounts.of(vocabulary, hashes, first)
                most = [gain(np.minimum(times, n), length) for times in (*(level - 1 for level in LEVELS[1:]), n)]
                steps = np.diff(np.stack([np.zeros(len(n), np.int64), *most]), axis=0)
                for item in asked:
                    bound = item.bounds(bitmaps, steps)
                    open_ = np.flatnonzero(bound >= item.least)
                    open_ = open_[np.argsort(-bound[open_], kind="stable")]
                    for some in (open_[:k], open_[k:]):  # the most promising first: they raise the bar for the rest
                        some = some[bound[some] >= item.least]
                        if len(some):
                            item.keep(ids[some], item.score(some, held, length))
        for (item_id, *_), item in zip(wanted, asked):
            columns = [pa.array([item_id] * len(item.ids), pa.int64()), pa.array(item.ids), pa.array(item.scores)]
            yield pa.record_batch(columns, names=["item_id", "doc_id", "score"])

    return docs.filter("doc_id is not null").mapInArrow(searched, "item_id long, doc_id long, score long")


def passes(items: DataFrame) -> Iterator[pa.Table]:
    """Search texts in parts of bounded size."""
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text)
        if size >= PASS_BYTES:
            yield as_table(held)
            held, size = [], 0
    if held:
        yield as_table(held)


def as_table(items: list[tuple[int | None, str]]) -> pa.Table:
    ids, texts = zip(*items)
    return pa.table([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], names=["item_id", "text"])


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each item its k highest-scoring documents: item_id, rank, doc_id, score.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are ignored.
    Rare terms weigh more, repeats count ever less, and long documents need more of them. Equal scores rank by
    ascending doc_id. A null text has no terms; an item without a term that some document holds gives no rows.
    Items that share an id are one item, with the first of their texts. Documents that share an id
    stay apart; those without one count in the statistics only. Every pass over the documents answers
    a bounded part of the items. No documents or no items give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    found, path = False, new_table_path(spark, "search")
    for part in passes(items.groupBy("item_id").agg(F.min("text").alias("text"))):
        hits = best_documents(docs, part, k)
        if hits is not None:
            append(hits, path)
            found = True
    if not found:
        return spark.createDataFrame([], RANKED)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return spark.read.parquet(path).withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
