"""Exact top-k search by inner product over all rows.

Vectors are sparse rows of integer weights. A task holds one block of candidates as postings
(for each dimension, which candidates have it and with what weight) and one block of queries;
each query term adds its weighted postings to a dense array of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.session import new_table_path
from pricefold.sources.store import write_new

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
BLOCK = "ids binary, rows binary, dims binary, weights binary"
HITS = "query_id long, vec_id long, score long"


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (id, vector of whole numbers) packed into blocks of non-zero weights."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                vector = part.column("vector")
                lengths = np.diff(np.asarray(vector.offsets, np.int64))
                weights = np.asarray(vector.flatten(), np.int64)
                rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
                dims = (np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
                keep = weights != 0
                parts = [np.asarray(part.column("id"), np.int64), rows[keep], dims[keep], weights[keep]]
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["ids", "rows", "dims", "weights"])

    return vectors.mapInArrow(packed, BLOCK)


def postings(rows: np.ndarray, dims: np.ndarray, weights: np.ndarray, n: int) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Per dimension, the candidates that have it and their weights; a well-filled one covers all ``n``."""
    order = np.argsort(dims, kind="stable")
    terms, first = np.unique(dims[order], return_index=True)
    out: dict[int, tuple[np.ndarray | slice, np.ndarray]] = {}
    for term, own in zip(terms.tolist(), np.split(order, first[1:])):
        if 4 * len(own) < n:
            out[term] = rows[own], weights[own]
        else:
            column = np.zeros(n, np.int64)
            column[rows[own]] = weights[own]
            out[term] = slice(None), column
    return out


def best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id; ``ids`` ascend."""
    at, end = np.searchsorted(ids, [own, own + 1]) if own < 2**63 - 1 else (len(ids), len(ids))
    open_ = np.delete(np.arange(len(ids)), slice(at, end)) if end > at else np.arange(len(ids))
    if len(open_) > k:
        values = scores[open_]
        least = np.partition(values, len(values) - k)[len(values) - k]
        above = open_[values > least]
        open_ = np.concatenate([above, open_[values == least][: k - len(above)]])
    return open_


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row its k best other rows: query_id, rank, vec_id, score.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; missing trailing dimensions
    count as zero. Rows whose id or vector is null, or with a null component, take no part.
    A row is never compared with its own id; repeated ids count as separate candidates for
    others. A repeated query id is searched once, with the smallest of its vectors. Query blocks meet candidate blocks, so memory is bounded by the block sizes and
    each task returns at most k rows a query. No rows give no hits.
    """
    sound = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    sound = sound.filter("id is not null and vector is not null and not exists(vector, x -> x is null)")
    queries = sound.filter(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    # Both sides are written once, so that pairing them repeats neither reading nor packing.
    store = lambda packed, name: write_new(packed, new_table_path(vectors.sparkSession, name)).select(F.struct("*").alias(name))
    asked, held = store(blocks(queries, QUERY_BLOCK), "query"), store(blocks(sound, CANDIDATE_BLOCK), "held")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"ids": np.int64, "rows": np.int32, "dims": np.int32, "weights": np.int64}
        for batch in batches:
            for row in batch.to_pylist():
                query, own = ({name: np.frombuffer(row[side][name], kind) for name, kind in kinds.items()} for side in ("query", "held"))
                order = np.argsort(own["ids"], kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                ids, lists = own["ids"][order], postings(place[own["rows"]], own["dims"], own["weights"], len(order))
                borders = np.searchsorted(query["rows"], np.arange(len(query["ids"]) + 1))
                out: list[tuple[np.ndarray, ...]] = []
                for i, name in enumerate(query["ids"].tolist()):
                    scores = np.zeros(len(ids), np.int64)
                    for term in range(borders[i], borders[i + 1]):
                        if found := lists.get(int(query["dims"][term])):
                            scores[found[0]] += found[1] * query["weights"][term]
                    top = best(scores, ids, name, k)
                    out.append((np.full(len(top), name), ids[top], scores[top]))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    hits = held.crossJoin(asked)  # a few rows of blocks on either side
    hits = hits.mapInArrow(scored, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(vector: Column, steps: int = 256) -> Column:
    """Components as whole steps, rounded down, so scores are exact; null if any is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(rows.select(F.col("vec_id").alias("id"), quantized(F.col("embedding")).alias("vector")), F.col("id") % 50 == 0)
