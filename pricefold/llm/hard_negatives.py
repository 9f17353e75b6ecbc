"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector is stored with its length and its angles to a few reference directions. Two angles to one
direction bound the angle between their vectors (the triangle inequality), and with the
lengths their inner product. Only pairs whose bounds reach into a wanted range of scores are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.session import new_table_path
from pricefold.sources.store import write_new

DIRECTIONS = 16
# Rows that the reference directions are chosen from; they decide the speed only.
SAMPLE_ROWS = 2048
ANCHOR_BLOCK, BLOCK = 1024, 8192
# Forgives rounding of angles.
SLACK = 1e-6
KINDS = {"ids": np.int64, "labels": np.int64, "vectors": np.int64, "angles": np.float64, "lengths": np.float64, "goals": np.int64, "positives": np.int64}
PACKED = ", ".join(f"{name} binary" for name in KINDS)
# No positive in this place.
NONE = np.iinfo(np.int64).min


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing trailing components are 0."""
    lengths = np.diff(np.asarray(column.offsets, np.int64))
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten(), np.int64)
    return out


def directions(vectors: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Reference directions far apart from each other: each next one is the vector worst covered so far."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    units = units[np.any(units != 0, axis=1)]
    chosen, nearest = [], np.full(len(units), -2.0)
    while len(units) and len(chosen) < count:
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def measured(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles to the reference directions, and lengths."""
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    cosines = vectors @ references.T / np.maximum(lengths, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), lengths


def score_bounds(angles: np.ndarray, length: float, others: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and most that a vector can score with others, given all angles to the reference directions."""
    near, far = np.zeros(len(others)), np.full(len(others), np.pi)
    if len(angles):
        both = others + angles
        near = np.maximum(np.abs(others - angles).max(axis=1) - SLACK, 0)
        far = np.minimum(np.minimum(both, 2 * np.pi - both).min(axis=1) + SLACK, np.pi)
    size = length * lengths
    room = 1 + size * 1e-9
    return size * np.cos(far) - room, size * np.cos(near) + room


def blocks(rows: DataFrame, references: np.ndarray, width: int, size: int, k: int) -> DataFrame:
    """Rows (id, label, vector, and the scores and ids of up to k positives) packed with their angles and lengths."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                vectors = matrix(part.column("vector"), width)
                goals = [[list(x) + [NONE] * (k - len(x)) for x in part.column(name).to_pylist()] for name in ("goals", "positives")]
                columns = [part.column("id"), part.column("label"), vectors, *measured(vectors, references), *goals]
                columns = [np.asarray(x, kind).tobytes() for x, kind in zip(columns, KINDS.values())]
                yield pa.record_batch([pa.array([x]) for x in columns], names=list(KINDS))

    return rows.select("id", "label", "vector", "goals", "positives").mapInArrow(packed, PACKED)


def opened(block: dict, width: int, k: int) -> dict[str, np.ndarray]:
    out = {name: np.frombuffer(block[name], kind) for name, kind in KINDS.items()}
    n = len(out["ids"])
    shapes = {"vectors": (n, width), "angles": (n, -1 if n and len(out["angles"]) else 0), "goals": (n, k), "positives": (n, k)}
    return out | {name: out[name].reshape(shape) for name, shape in shapes.items()}


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def surely_beaten(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Whether k others score higher for certain; ``low`` is that of rows sure to count."""
    return high < np.partition(low, len(low) - k)[len(low) - k] if len(low) >= k else np.zeros(len(high), bool)


def positives(anchor: dict, held: dict, i: int, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The block's k best rows with the anchor's label, as anchor, partner and score."""
    own = np.flatnonzero((held["labels"] == anchor["labels"][i]) & (held["ids"] != anchor["ids"][i]))
    low, high = score_bounds(anchor["angles"][i], anchor["lengths"][i], held["angles"][own], held["lengths"][own])
    own = own[~surely_beaten(low, high, k)]
    scores = held["vectors"][own] @ anchor["vectors"][i]
    top = best(held["ids"][own], scores, k)
    yield np.full(len(top), NONE), held["ids"][own][top], scores[top]


def negatives(anchor: dict, held: dict, i: int, count: int, least: int, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each positive of the anchor the block's ``count`` best rows of another label in its range of scores."""
    goals = anchor["goals"][i]
    goals = goals[goals != NONE]
    other = np.flatnonzero(held["labels"] != anchor["labels"][i])
    low, high = score_bounds(anchor["angles"][i], anchor["lengths"][i], held["angles"][other], held["lengths"][other])
    wanted = np.zeros(len(other), bool)
    for goal in np.unique(goals).tolist():
        inside = (100 * low >= least * goal) & (100 * high <= most * goal)
        reaches = (100 * high >= least * goal) & (100 * low <= most * goal)
        wanted |= reaches & ~surely_beaten(low[inside], high, count)
    other = other[wanted]
    scores = held["vectors"][other] @ anchor["vectors"][i]
    for goal, positive in zip(goals.tolist(), anchor["positives"][i]):
        fits = np.flatnonzero((100 * scores >= least * goal) & (100 * scores <= most * goal))
        top = fits[best(held["ids"][other][fits], scores[fits], count)]
        yield np.full(len(top), positive), held["ids"][other][top], scores[top]


def hits(anchors: DataFrame, held: DataFrame, width: int, k: int, find) -> DataFrame:
    """What ``find`` yields for every anchor and block: anchor_id, positive_id, id, score."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                anchor, block = opened(row["anchor"], width, k), opened(row["held"], width, k)
                out = [(np.full(len(x[0]), own), *x) for j, own in enumerate(anchor["ids"]) for x in find(anchor, block, j)]
                if out:
                    yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], names=["anchor_id", "positive_id", "id", "score"])

    pairs = held.select(F.struct("*").alias("held")).crossJoin(anchors.select(F.struct("*").alias("anchor")))  # a few rows of blocks on either side
    return pairs.mapInArrow(found, "anchor_id long, positive_id long, id long, score long")


def mine(vectors: DataFrame, is_anchor: Column, k: int = 5, count: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor's ``k`` best rows of its label, the ``count`` best of other labels that score
    ``least`` to ``most`` percent as high: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers; other columns are ignored and
    missing trailing components count as 0. Scores are inner products with the anchor; equal ones
    rank by ascending id. Rows with a null id, label, vector or component take no part. Of rows that share an id only the one
    with the smallest label, then vector, does. An anchor without positives, or without negatives
    in range, gives no rows, as does an empty table.
    """
    spark = vectors.sparkSession
    sound = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    sound = sound.filter("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    single = sound.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    rows = write_new(single, new_table_path(spark, "labelled_vectors"))
    width, anchors_n = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if(is_anchor)).first()
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().column("vector").combine_chunks()
    references = directions(matrix(sample, width))

    none = F.array().cast("array<long>")
    pack = lambda table, size, name: write_new(blocks(table, references, width, size, k), new_table_path(spark, name))
    held = pack(rows.withColumns({"goals": none, "positives": none}), BLOCK, "vector_blocks")
    few = max(1, -(-anchors_n // ANCHOR_BLOCK))
    anchors = rows.filter(is_anchor)
    asked = pack(anchors.withColumns({"goals": none, "positives": none}).coalesce(few), ANCHOR_BLOCK, "anchor_blocks")
    near = hits(asked, held, width, k, lambda anchor, block, i: positives(anchor, block, i, k))
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = near.withColumn("rank", rank).filter(F.col("rank") <= k).groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("near"))
    goals = anchors.join(near, F.col("id") == F.col("anchor_id")).withColumns({"goals": F.col("near.score"), "positives": F.col("near.id")})
    goals = write_new(goals.select("id", "label", "vector", "goals", "positives"), new_table_path(spark, "anchor_goals"))
    asked = pack(goals.coalesce(few), ANCHOR_BLOCK, "goal_blocks")
    hard = hits(asked, held, width, k, lambda anchor, block, i: negatives(anchor, block, i, count, least, most))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    hard = hard.withColumn("rank", rank).filter(F.col("rank") <= count)
    scores = goals.select(F.col("id").alias("anchor_id"), F.inline(F.arrays_zip(F.col("positives").alias("positive_id"), F.col("goals").alias("positive_score"))))
    return hard.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
