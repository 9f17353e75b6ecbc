"""Write packed token windows in a shuffled training order that needs no sort key table.

A keyed Feistel permutation maps each window's running number to its place in the training
order. Places are cut into shards of a fixed number of windows and a fixed number of bytes per
window, so a reader finds any place by arithmetic and can resume from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.llm.packing import WINDOW, packed_runs
from pricefold.llm.textblocks import mix
from pricefold.session import new_table_path
from pricefold.sources.store import write_new

SHARD_WINDOWS = 256
ROUNDS = 4
SHARDS = "shard long, first_slot long, windows long, stride long, data binary"


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of 0..size-1 onto itself.

    A balanced Feistel network permutes the next power of four; a result outside the range is
    permuted again until it falls inside, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out = np.asarray(numbers, np.int64).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_windows(docs: DataFrame, window: int = WINDOW, vocabulary: str | None = None) -> DataFrame:
    """Packed windows as rows: ids as 16-bit numbers, zero-padded to the full width."""

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first = TaskContext.get().partitionId(), 0
        for _, run in packed_runs(batches, window, vocabulary):
            table = np.zeros((run.windows, window), "<u2")
            for d, s, n, w, o in zip(*(x.tolist() for x in (run.doc, run.start, run.length, run.window, run.offset))):
                table[w, o : o + n] = run.ids[d][s : s + n]
            for a in range(0, run.windows, 1024):
                rows = table[a : a + 1024]
                numbers = np.arange(first + a, first + a + len(rows))
                yield pa.record_batch(
                    [pa.array(np.full(len(rows), task)), pa.array(numbers), pa.array([x.tobytes() for x in rows], pa.binary())],
                    names=["task", "number", "ids"],
                )
            first += run.windows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(filled, "task long, number long, ids binary")


def training_shards(docs: DataFrame, key: int = 1, window: int = WINDOW, shard_windows: int = SHARD_WINDOWS, vocabulary: str | None = None) -> DataFrame:
    """All documents as token shards in training order, one row per shard.

    ``data`` holds ``windows`` windows of ``stride`` bytes each; the first one has the place
    ``first_slot`` in the training order. Only the last shard may be shorter. Null and empty
    texts give their end id alone; an empty table gives no rows. The windows are written once
    to the shared folder, so their numbers stay the same when a task runs again.
    """
    spark = docs.sparkSession
    windows = write_new(token_windows(docs, window, vocabulary), new_table_path(spark, "token_windows"))
    counts = windows.groupBy("task").agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))  # one row per writing task
    total = windows.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, held = None, 0, []

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"shard": at, "first_slot": first, "windows": len(held), "stride": 2 * window, "data": b"".join(held)}],
                pa.schema([("shard", pa.int64()), ("first_slot", pa.int64()), ("windows", pa.int64()), ("stride", pa.int64()), ("data", pa.binary())]),
            )

        for batch in batches:
            for place, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist()):
                if place // shard_windows != at:
                    if held:
                        yield shard()
                    at, first, held = place // shard_windows, place, []
                held.append(ids)
        if held:
            yield shard()

    return (
        windows.join(F.broadcast(firsts), "task")  # one row per task that wrote windows
        .select(slot(F.col("first") + F.col("number")).alias("slot"), "ids")
        .withColumn("shard", F.floor(F.col("slot") / shard_windows))
        .repartitionByRange(F.col("shard"))
        .sortWithinPartitions("slot")
        .select("slot", "ids")
        .mapInArrow(joined, SHARDS)
    )


def windows_from(shards: DataFrame, slot: int) -> DataFrame:
    """The windows from one place of the training order on, to start or resume reading there."""
    rows = shards.filter(F.col("first_slot") + F.col("windows") > slot)
    rows = rows.select("first_slot", "stride", "data", F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("i"))
    rows = rows.select((F.col("first_slot") + F.col("i")).alias("slot"), F.expr("substring(data, int(i * stride + 1), int(stride))").alias("ids"))
    return rows.filter(F.col("slot") >= slot)


def document_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus tokenized, packed and laid out in training order."""
    return training_shards(spark.read.parquet(f"{folder}/documents.parquet"))
