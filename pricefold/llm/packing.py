"""Pack documents into fixed windows of token ids with best-fit decreasing.

A document longer than a window is first cut into full windows; what is left of it, and
every shorter document, is placed whole into the open window with the least room that
still fits. Packing works on bounded runs of rows inside each task, so nothing is
shuffled and a lost task repeats only its own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tokens import encoder
from pricefold.sources.arrow import byte_slices

WINDOW = 2048
END_ID = 1
# Tokens packed together: enough for a tight fit, few enough to hold in a task.
RUN_TOKENS = 8 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining room; a segment tree over the room finds the tightest fit."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, room: int, which: int) -> None:
        self._at[room].append(which)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The open window with the least room of at least ``size``, as (room, window)."""
        node = size + self._leaves
        if not self._counts[node]:
            while node > 1 and (node & 1 or not self._counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._counts[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return room, self._at[room].pop()

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of every piece (none longer than a window), and the number of windows."""
    which, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    windows, n = OpenWindows(window), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = windows.take(size) if size < window else None
        room, w = found or (window, n)
        n += found is None
        which[i], offset[i] = w, window - room
        if room > size:
            windows.put(room - size, w)
    return which, offset, n


@dataclass
class Run:
    """Documents packed together: their ids and, per piece, where it comes from and where it goes."""

    ids: list[np.ndarray]
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    windows: int


def pack_run(ids: list[np.ndarray], window: int) -> Run:
    sizes = np.array([len(x) for x in ids], np.int64)
    pieces = -(-sizes // window)
    doc = np.repeat(np.arange(len(ids)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(sizes[doc] - start, window)
    return Run(ids, doc, start, length, *best_fit(length, window))


def packed_runs(batches: Iterator[pa.RecordBatch], window: int, vocabulary: str | None) -> Iterator[tuple[list, Run]]:
    """Encode the texts and pack them run by run; gives each run's document ids with it."""
    encode = encoder(vocabulary).encode
    docs: list = []
    ids: list[np.ndarray] = []
    held = 0
    for part in byte_slices(batches):
        docs += part.column("doc_id").to_pylist()
        for text in part.column("text"):
            ids.append(np.append(encode(text.as_py()), np.uint16(END_ID)))
            held += len(ids[-1])
        if held >= RUN_TOKENS:
            yield docs, pack_run(ids, window)
            docs, ids, held = [], [], 0
    if docs:
        yield docs, pack_run(ids, window)


def pack(docs: DataFrame, window: int = WINDOW, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which window.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every document ends with
    an end id, so a null or empty text gives one piece of length 1. ``ids`` holds the piece's
    token ids as little-endian 16-bit numbers. Repeated rows are packed each on their own. An
    empty table gives no rows. Window ids are unique; a window's unused end is padding.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for names, run in packed_runs(batches, window, vocabulary):
            for a in range(0, len(run.doc), 4096):
                part = slice(a, a + 4096)
                doc, start, length = run.doc[part], run.start[part], run.length[part]
                cut = [run.ids[d][s : s + n].astype("<u2").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.record_batch(
                    [
                        pa.array([names[d] for d in doc.tolist()], pa.int64()),
                        pa.array(start),
                        pa.array(length),
                        pa.array([len(run.ids[d]) for d in doc.tolist()], pa.int64()),
                        pa.array(run.window[part] + first),
                        pa.array(run.offset[part]),
                        pa.array(cut, pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            first += run.windows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECES)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids by the CRC-32 of the ids as little-endian 32-bit numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in batch.column("ids").to_pylist()]
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    return pieces.mapInArrow(summed, PIECES.replace("ids binary", "ids_crc32 long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document goes when the corpus is packed into training windows."""
    return piece_checksums(pack(spark.read.parquet(f"{folder}/documents.parquet")))
