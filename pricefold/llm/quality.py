"""Keep or reject documents: fixed repetition rules, then a learned quality probability.

The model is a logistic regression over hashed words and hashed runs of characters, fitted on a
bounded sample of labelled documents, with its probabilities calibrated on rows it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.textblocks import TextBlock, mix, owners
from pricefold.sources.arrow import byte_slices

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Lowest calibrated probability of good quality at which a document is kept.
LEAST_QUALITY = 0.5
# Labelled documents used for fitting, at most (about: chosen by a hash of their id).
SAMPLE_ROWS = 3000
# Longer texts are not used for fitting, so that the sample is bounded in size too.
SAMPLE_CHARS = 1 << 15
BUCKET_BITS = 17
GRAM_BYTES = 4

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_TEXT_SALT = np.uint64(0x9E3779B97F4A7C15)
FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = "doc_id long, " + "".join(f"{x} long, " for x in FACTS) + "base_failed boolean, quality double, kept boolean"


def per_item(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of item values per text, for items grouped by text with borders ``first``."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def facts(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts for every text: words, their characters, symbols, repeated lines and repeated passages."""
    starts, ends, first = block.words
    owner = owners(first).astype(np.uint64)
    characters = (block.data & 0xC0) != 0x80

    lines, line_ends = block.runs(block.data != 10)
    filled = np.concatenate([[0], np.cumsum(block.is_word_byte)])
    worded = filled[line_ends] > filled[lines]
    lines, line_ends = lines[worded], line_ends[worded]
    first_line = np.searchsorted(lines, block.offsets)
    keys = mix(block.hashes(lines, line_ends) + owners(first_line).astype(np.uint64) * _TEXT_SALT)
    repeated_line = np.ones(len(keys), np.int64)
    repeated_line[np.unique(keys, return_index=True)[1]] = 0

    covered = np.zeros(len(starts), np.int64)
    if len(starts) >= REPEAT_WORDS:
        words = mix(block.hashes(starts, ends))
        n = len(words) - REPEAT_WORDS + 1
        keys = owner[:n] * _TEXT_SALT
        for k in range(REPEAT_WORDS):
            keys = keys * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
        at = np.flatnonzero(owner[:n] == owner[REPEAT_WORDS - 1 :])
        keys = mix(keys[at])
        order = np.sort(keys)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            at = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
            edges = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + REPEAT_WORDS, -1)
            covered = (np.cumsum(edges[:-1]) > 0).astype(np.int64)
    return {
        "n_words": np.diff(first),
        "word_chars": block.per_text(characters & block.is_word_byte),
        "n_symbols": block.per_text(_IS_SYMBOL[block.data]),
        "n_dup_lines": per_item(first_line, repeated_line),
        "n_repeat_words": per_item(first, covered),
    }


def features(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every word and of every short run of bytes, each with the texts' borders."""
    starts, ends, first = block.words
    shift = np.uint64(64 - BUCKET_BITS)
    words = (mix(block.hashes(starts, ends)) >> shift).astype(np.int64)
    grams = (mix(block.gram_hashes(GRAM_BYTES)) >> shift).astype(np.int64) + (1 << BUCKET_BITS)
    whole = np.ones(len(block.data), bool)
    for k in range(1, GRAM_BYTES):  # a run that begins here would reach into the next text
        last = block.offsets[1:] - k
        whole[last[last >= block.offsets[:-1]]] = False
    borders = np.concatenate([[0], np.cumsum(whole)])[block.offsets]
    return [(words, first), (grams[whole[: len(grams)]], borders)]


@dataclass
class QualityModel:
    """Weights by bucket; the score is the mean weight over words plus that over runs of bytes."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, block: TextBlock) -> np.ndarray:
        out = np.zeros(len(block))
        for buckets, first in features(block):
            out += per_item(first, self.weights[buckets]) / np.maximum(np.diff(first), 1)
        return out

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return sigmoid(self.slope * self.scores(block) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as (text, bucket, share of the text's words or runs), computed slice by slice."""
    out, done = [], 0
    for part in byte_slices(iter([pa.record_batch([texts], names=["text"])])):
        block = TextBlock(part.column("text"))
        for buckets, first in features(block):
            keys = (owners(first) << (BUCKET_BITS + 1)) | buckets[: first[-1]]
            keys, counts = np.unique(keys, return_counts=True)
            owner = keys >> (BUCKET_BITS + 1)
            share = counts / np.diff(first)[owner]
            out.append(((owner + done).astype(np.int32), (keys & ((2 << BUCKET_BITS) - 1)).astype(np.int32), share.astype(np.float32)))
        done += len(block)
    owner, bucket, share = (np.concatenate(x) for x in zip(*out))
    return owner, bucket, share


def fit(texts: pa.Array, good: np.ndarray, steps: int = 40, rate: float = 2.0) -> QualityModel:
    """Fit on four fifths of the rows by full-batch gradient steps, calibrate on the rest."""
    model = QualityModel(np.zeros(2 << BUCKET_BITS))
    owner, bucket, share = shares(texts)
    scores = lambda: np.bincount(owner, model.weights[bucket] * share, len(good))
    held_out = np.arange(len(good)) % 5 == 0 if len(good) >= 50 else np.zeros(len(good), bool)
    # Both classes weigh the same, so a rare one is learned too.
    weight = np.where(good, 1 / max(1, good.sum()), 1 / max(1, (~good).sum())) / 2 * ~held_out
    first_moment, second_moment = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        error = (sigmoid(scores()) - good) * weight
        gradient = np.bincount(bucket, error[owner] * share, len(model.weights))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        model.weights += -rate * (first_moment / (1 - 0.9**step)) / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-7)
    seen = held_out if held_out.any() else np.ones(len(good), bool)
    model.slope, model.shift = calibrated(scores()[seen], good[seen])
    return model


def calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt's smoothed targets, Newton steps)."""
    n, m = good.sum(), (~good).sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (m + 2))
    spread = max(float(scores.std()), 1e-9)
    x = np.stack([scores / spread, np.ones(len(scores))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(at @ x)
        at -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
    return float(at[0] / spread), float(at[1])


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on a bounded sample of labelled documents; None when fewer than two classes are labelled."""
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    n = known.count()
    share = min(1.0, sample_rows / max(n, 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select("doc_id", "text").filter(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    table = rows.toArrow().combine_chunks().sort_by("doc_id")
    good = table.column("quality").to_numpy() > 0
    if good.all() or not good.any():
        return None
    return fit(table.column("text").combine_chunks(), good)


def judge(docs: DataFrame, model: QualityModel | None, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Counts, base rules, quality probability and verdict for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text has no words and
    fails the base rules. Repeated rows are judged alike. Without a model only the base rules
    decide and the quality is null. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            block = TextBlock(part.column("text"))
            counts = facts(block)
            failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
            quality = shared.value.probabilities(block) if shared.value else np.ones(len(block))
            columns = [part.column("doc_id"), *(pa.array(counts[x], pa.int64()) for x in FACTS), pa.array(failed)]
            columns += [pa.array(quality, mask=np.full(len(block), shared.value is None)), pa.array(~failed & (quality >= least_quality))]
            yield pa.record_batch(columns, names=["doc_id", *FACTS, "base_failed", "quality", "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judged, VERDICT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus are good enough to train on, and why not."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
