"""Tell a text's language by prediction by partial matching over its bytes.

Each language has a tree of byte contexts, up to three bytes deep, learned once and then frozen.
A byte costs its code length in the deepest context that has seen it, plus an escape for each
deeper context that has not. The language that codes the whole text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.textblocks import TextBlock
from pricefold.sources.arrow import byte_slices

DEPTH = 3
UNKNOWN = "und"
# Documents a language is learned from, at most (about: chosen by a hash of their id).
SAMPLE_DOCS = 600


def contexts(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes ending at each position (from the first full one on), as one number."""
    n = max(0, len(data) - size + 1)
    out = np.zeros(n, np.uint32)
    for k in range(size):
        out = (out << np.uint32(8)) | data[k : k + n]
    return out


@dataclass
class ContextTrees:
    """For every depth: the known byte strings with their code length, and the escape of each context."""

    languages: list[str]
    strings: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, strings: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Bits of the last byte of each string after the bytes before it, per language."""
        if depth < 0:
            return np.full((len(strings), len(self.languages)), 8.0, np.float32)
        at = np.minimum(np.searchsorted(self.strings[depth], strings), len(self.strings[depth]) - 1)
        out = self.bits[depth][at]
        new = np.flatnonzero(self.strings[depth][at] != strings)
        if len(new):
            out[new] = self.escaped(strings[new], depth)
        return out

    def escaped(self, strings: np.ndarray, depth: int) -> np.ndarray:
        before = strings >> np.uint32(8)
        at = np.minimum(np.searchsorted(self.contexts[depth], before), len(self.contexts[depth]) - 1)
        escape = np.where((self.contexts[depth][at] == before)[:, None], self.escapes[depth][at], 0)
        return escape + self.code_lengths(strings & np.uint32(256**depth - 1), depth - 1)

    def texts(self, block: TextBlock) -> np.ndarray:
        """Code length of every whole text in every language; its first bytes have shorter contexts."""
        out = np.zeros((len(block), len(self.languages)))
        first = block.offsets[:-1]
        for depth in range(DEPTH):
            rows = np.flatnonzero(np.diff(block.offsets) > depth)
            strings = np.zeros(len(rows), np.uint32)
            for k in range(depth + 1):
                strings = (strings << np.uint32(8)) | block.data[first[rows] + k]
            out[rows] += self.code_lengths(strings, depth)
        strings = contexts(block.data, DEPTH + 1)
        for a in range(0, len(strings), 1 << 18):
            bits = self.code_lengths(strings[a : a + (1 << 18)])
            sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
            begins = np.clip(block.offsets[:-1] - a, 0, len(bits))
            ends = np.clip(np.maximum(block.offsets[1:] - DEPTH, block.offsets[:-1]) - a, 0, len(bits))
            out += sums[ends] - sums[begins]
        return out


def freeze(languages: list[str], language: np.ndarray, strings: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Trees from counts of (language, byte string of full depth); an escape weighs as many as the distinct next bytes."""
    trees = ContextTrees(languages, [], [], [], [])
    for depth in range(DEPTH + 1):
        own = strings & np.uint32(256 ** (depth + 1) - 1) if depth < DEPTH else strings
        known, at = np.unique(own, return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        np.add.at(table, (at, language), counts)
        before, parent = np.unique(known >> np.uint32(8), return_inverse=True)
        total, distinct = (np.zeros((len(before), len(languages))) for _ in range(2))
        np.add.at(total, parent, table)
        np.add.at(distinct, parent, table > 0)
        weight = np.maximum(total + distinct, 1)
        trees.contexts.append(before)
        trees.escapes.append(np.where(total > 0, -np.log2(np.maximum(distinct, 1) / weight), 0).astype(np.float32))
        trees.strings.append(known)
        trees.bits.append(np.zeros((0, 0), np.float32))
        seen = -np.log2(np.maximum(table, 1) / weight[parent])
        trees.bits[depth] = np.where(table > 0, seen, trees.escaped(known, depth)).astype(np.float32)
    return trees


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees | None:
    """Context trees of every value of ``lang``, from at most about ``sample_docs`` documents each.

    Rows without text or language are ignored; None when nothing is left. The byte strings of the
    sample reach the driver as counts.
    """
    known = docs.filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, int(min(1.0, sample_docs / sizes[name]) * (1 << 30)))))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            block, langs = TextBlock(part.column("text")), np.array(part.column("lang").to_pylist())
            for name in np.unique(langs).tolist():
                texts = [block.data[a:b] for a, b, own in zip(block.offsets, block.offsets[1:], langs == name) if own]
                found, n = np.unique(np.concatenate([contexts(x, DEPTH + 1) for x in texts]), return_counts=True)
                yield pa.record_batch([pa.array([name] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)], names=["lang", "string", "n"])

    rows = sample.select("lang", "text").mapInArrow(counted, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    place = {name: i for i, name in enumerate(languages)}
    language = np.array([place[x] for x in table.column("lang").to_pylist()], np.int64)
    if not len(language):
        return None
    return freeze(languages, language, table.column("string").to_numpy().astype(np.uint32), table.column("n").to_numpy())


def predict_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Language and certainty (0 to 1) of every row's whole text, from the text alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text that is null or has no
    letter is ``und`` with certainty 0, as is every text when nothing was learned. An empty
    table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for part in byte_slices(batches):
            lettered = np.array(part.column("lettered").to_pylist(), bool)
            names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if trees is not None:
                bits = trees.texts(TextBlock(part.column("text")))
                names[lettered] = np.array(trees.languages, object)[bits.argmin(axis=1)[lettered]]
                odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                score = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            yield pa.record_batch([part.column("doc_id"), pa.array(names.tolist(), pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by a checksum of the id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    trees = learn(docs.filter(~is_held_out(F.col("doc_id"))))
    return predict_language(docs, trees).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
