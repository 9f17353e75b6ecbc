"""Remove passages that occur earlier in the corpus, exact to the byte.

A passage repeats when all its bytes lie in strings of a fixed width that also start earlier.
Every such string is led by an anchor, its smallest short gram; strings with one anchor form a
stretch. Equal strings have equal anchors, so stretches meet by anchor: a stretch that
occurred before goes at once, and one whose anchor is unique is new. The few others, which
agree only in part, are settled by suffix arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.functions.ids import assign_ids
from pricefold.llm.rows import shared_ids
from pricefold.llm.textblocks import TextBlock, mix
from pricefold.session import new_table_path
from pricefold.sources.arrow import byte_slices
from pricefold.sources.store import write_new

WIDTH = 100
GRAM = 24
# Different stretches with one anchor that one suffix array takes; more are dealt over several.
SHARD_STRETCHES = 4096
SHARD_BYTES = 1 << 20
# Texts cut together; repeats among them are settled at once.
SLICE_BYTES = 2 << 20
_POSITION_BITS = np.uint64(28)
STRETCH = "anchor long, content long, doc_id long, place long, known boolean"

# A place is a text's number among those that share its id, a start in bytes and a number of strings, in one
# sortable number. Equal rows count as one document.
LEAST_ID = -(2**63)
_CHECK_BITS, _START_BITS, _COUNT_BITS = 20, 34, 8


def place_of(check: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (check.astype(np.int64) << (_START_BITS + _COUNT_BITS)) | (start.astype(np.int64) << _COUNT_BITS) | count


def place_parts(place: Column) -> tuple[Column, Column, Column]:
    """Check, start and count of a place."""
    start = F.shiftright(place, _COUNT_BITS).bitwiseAND(F.lit((1 << _START_BITS) - 1))
    return F.shiftright(place, _START_BITS + _COUNT_BITS), start, place.bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))


def identified(docs: DataFrame) -> DataFrame:
    """``named`` (the id as given), ``text``, and ``doc_id`` and ``check``, which together tell documents apart.

    Texts without an id get the smallest numbers there are, those that share one are numbered by ``check``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("named"), text.alias("text"))
    shared = shared_ids(docs)
    if shared is None:
        return rows.select("named", F.col("named").alias("doc_id"), "text", F.lit(0).cast("long").alias("check"))
    same = F.col("named").eqNullSafe(F.col("shared"))
    texts = rows.join(shared.toDF("shared"), same, "left_semi").select("named", F.xxhash64("text").alias("hash")).distinct()
    unnamed = assign_ids(texts.filter("named is null"), "number", ["hash"], LEAST_ID).withColumn("rank", F.lit(0))
    rank = F.row_number().over(Window.partitionBy("named").orderBy("hash")) - 1
    within = F.when(rank < 1 << _CHECK_BITS, rank).otherwise(F.raise_error(F.lit("too many different texts share one doc_id")).cast("int"))
    named = texts.filter("named is not null").select("named", "hash", F.col("named").alias("number"), within.alias("rank"))
    numbers = write_new(unnamed.select(named.columns).union(named), new_table_path(docs.sparkSession, "text_numbers")).toDF("_named", "_hash", "number", "rank")
    found = rows.join(numbers, F.col("named").eqNullSafe(F.col("_named")) & (F.xxhash64("text") == F.col("_hash")), "left")
    return found.select("named", F.coalesce("number", "named").alias("doc_id"), "text", F.coalesce("rank", F.lit(0)).cast("long").alias("check"))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def repeats_in_slice(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which stretches have an equal one with an earlier document or place beside them."""
    order = np.lexsort((place, doc, content, anchor))
    head = np.append(True, (anchor[order][1:] != anchor[order][:-1]) | (content[order][1:] != content[order][:-1]))
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = (doc[order] != doc[first]) | (place[order] != place[first])
    return out


def stretches(docs: DataFrame) -> DataFrame:
    """Every document as stretches: runs of strings that share their anchor.

    A stretch that occurs earlier in the same slice of texts is ``known`` to repeat. It needs no
    company, so it gets an anchor of its own: a passage that fills the corpus then sends one
    stretch a slice, not one a document, to the task that owns its anchor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, limit=SLICE_BYTES):
            block = TextBlock(part.column("text"))
            if len(block.data) < WIDTH:
                continue
            grams = mix(block.gram_hashes(GRAM))
            places = np.arange(len(grams), dtype=np.uint64)
            lead = sliding_least((grams >> _POSITION_BITS << _POSITION_BITS) | places, WIDTH - GRAM + 1) & np.uint64((1 << 28) - 1)
            lead = lead.astype(np.int64)
            last = np.maximum(block.offsets[1:] - WIDTH + 1, block.offsets[:-1])
            inside = np.zeros(len(lead) + 1, np.int64)
            np.add.at(inside, np.minimum(block.offsets[:-1], len(lead)), 1)
            np.add.at(inside, np.minimum(last, len(lead)), -1)
            inside = np.cumsum(inside[:-1]) > 0
            opens = inside.copy()
            opens[1:] &= ~inside[:-1] | (lead[1:] != lead[:-1])
            borders = block.offsets[:-1][np.diff(block.offsets) >= WIDTH]
            opens[borders] = True
            start = np.flatnonzero(opens)
            if not len(start):
                continue
            owner = np.searchsorted(block.offsets, start, side="right") - 1
            end = np.minimum(np.append(start[1:], len(lead)), last[owner])
            content = mix(block.hashes(start, end + WIDTH - 1) + (lead[start] - start).astype(np.uint64))
            anchor = grams[lead[start]]
            ids, check = part.column("doc_id").to_numpy(), part.column("check").to_numpy()
            place, doc = place_of(check[owner], start - block.offsets[owner], end - start), ids[owner]
            known = repeats_in_slice(anchor, content, doc, place)
            anchor = np.where(known, mix(place.astype(np.uint64) ^ mix(doc.astype(np.uint64))), anchor)
            columns = [pa.array(x.astype(np.int64)) for x in (anchor, content, doc, place)]
            yield pa.record_batch([*columns, pa.array(known)], names=["anchor", "content", "doc_id", "place", "known"])

    return docs.select("doc_id", "text", "check").mapInArrow(cut, STRETCH)


def equal_strings(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of the ``width`` bytes from every position: equal numbers for equal strings.

    Suffixes are sorted by their first bytes, then again and again by what follows the part
    already sorted; only suffixes that still tie take part. At ``width`` bytes it stops: suffixes
    that tie then have at least that much in common.
    """
    n = len(data)
    padded = np.append(data, np.zeros(width + 8, np.uint8))
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + n]
    order = np.argsort(keys)
    rank = np.zeros(n + width, np.int64)
    places = np.arange(n)
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    rank[order] = np.maximum.accumulate(np.where(new, places, 0)) + 1
    sorted_to = 8
    while sorted_to < width:
        step = min(sorted_to, width - sorted_to)
        heads = rank[order]
        tied = np.zeros(n, bool)
        same = heads[1:] == heads[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffixes = order[at]
        keys = (rank[suffixes] << 32) | rank[suffixes + step]
        by = np.argsort(keys)
        suffixes, keys = suffixes[by], keys[by]
        order[at] = suffixes
        new = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        sorted_to += step
    return rank[:n]


def settled(partial: DataFrame, docs: DataFrame) -> DataFrame:
    """Strings of partly agreeing stretches that occur earlier, as places.

    Stretches of one shard meet in one suffix array. Where an anchor's stretches are dealt over
    several shards, the first of each string in a shard also meets those of the others by hash.
    """
    check, start, count = place_parts(F.col("place"))
    item = F.struct(F.col("shard"), start.alias("start"), count.alias("count"), F.col("spread"))
    by_doc = partial.groupBy("doc_id", check.alias("check")).agg(F.collect_list(item).alias("items"))
    texts = docs.join(by_doc, ["doc_id", "check"])

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, limit=SLICE_BYTES):
            rows = []
            for doc, check, text, items in zip(*(part.column(x).to_pylist() for x in ("doc_id", "check", "text", "items"))):
                data = text.encode()
                rows += [(x["shard"], doc, check, x["start"], x["count"], x["spread"], data[x["start"] : x["start"] + x["count"] + WIDTH - 1]) for x in items]
            names = ["shard", "doc_id", "check", "start", "count", "spread", "data"]
            kinds = [*[pa.int64()] * 5, pa.bool_(), pa.binary()]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for shard in shards(batches):
            held.append(shard)
            size += shard.nbytes
            if size >= SHARD_BYTES:
                yield from repeated(pa.concat_batches(held))
                held, size = [], 0
        if held:
            yield from repeated(pa.concat_batches(held))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pricefold.llm.deduplication import whole_groups

        return whole_groups(batches, "shard")

    def repeated(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        block = TextBlock(rows.column("data"))
        doc, check, start, count = (rows.column(x).to_numpy() for x in ("doc_id", "check", "start", "count"))
        owner = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = block.offsets[owner] + step
        rank = equal_strings(block.data, WIDTH)[at]
        place = place_of(check[owner], start[owner] + step, np.ones(len(owner), np.int64))
        order = np.lexsort((place, doc[owner], rank))
        head = np.append(True, rank[order][1:] != rank[order][:-1])
        first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        later = np.zeros(len(order), bool)
        later[order] = (place[order] != place[first]) | (doc[owner][order] != doc[owner][first])
        spread = ~later & rows.column("spread").to_numpy(zero_copy_only=False)[owner]
        keep = np.flatnonzero(later | spread)
        string = mix(block.hashes(at[keep], at[keep] + WIDTH)).astype(np.int64)
        yield pa.record_batch([pa.array(doc[owner][keep]), pa.array(place[keep]), pa.array(string, mask=later[keep])], names=["doc_id", "place", "string"])

    parts = texts.select("doc_id", "check", "text", "items").mapInArrow(fetched, "shard long, doc_id long, check long, start long, count long, spread boolean, data binary")
    found = parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(resolved, "doc_id long, place long, string long")
    found = write_new(found, new_table_path(docs.sparkSession, "partial_repeats"))
    open_ = found.filter("string is not null")
    firsts = open_.groupBy("string").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    across = open_.join(firsts, "string").filter(F.struct("doc_id", "place") != F.col("first"))
    return found.filter("string is null").select("doc_id", "place").union(across.select("doc_id", "place"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """Places of all strings that start earlier too; ``docs`` comes from ``identified``."""
    spark = docs.sparkSession
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "place")
    rows = stretches(docs).repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "place")
    rows = rows.withColumn("again", F.col("known") | (F.first("doc_id").over(same) != F.col("doc_id")) | (F.first("place").over(same) != F.col("place")))
    rows = rows.withColumn("number", F.row_number().over(same))
    new = F.when(~F.col("again") & (F.col("number") == 1), 1).otherwise(0)
    rows = rows.withColumn("kinds", F.sum(new).over(Window.partitionBy("anchor")))
    marks = rows.filter(F.col("again") | ((F.col("kinds") > 1) & (F.col("number") == 1)))
    shards = F.ceil(F.col("kinds") / SHARD_STRETCHES)
    shard = F.when(shards > 1, F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), shards))).otherwise(F.col("anchor"))
    marks = marks.select("doc_id", "place", F.when(~F.col("again"), shard).alias("shard"), (shards > 1).alias("spread"))
    marks = write_new(marks, new_table_path(spark, "repeat_marks"))
    return marks.filter("shard is null").select("doc_id", "place").union(settled(marks.filter("shard is not null"), docs))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row with its repeated passages removed, and what was removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means a smaller id, or an
    earlier start in the same document. A null text is empty; a null id is the smallest. Rows
    equal in id and text are one document and lose the same bytes; rows that share an id but
    not the text are told apart, in a fixed order (a million texts an id at most, more are refused; any number
    without an id). ``kept`` is what remains, as bytes, since a
    removed passage can end inside a character. An empty table gives no rows.
    """
    known = identified(docs)
    check, start, count = place_parts(F.col("place"))
    places = repeated_places(known).select("doc_id", check.alias("check"), F.struct(start.alias("start"), count.alias("count")).alias("run"))
    runs = places.groupBy("doc_id", "check").agg(F.collect_list("run").alias("runs"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, limit=SLICE_BYTES):
            block, rows = TextBlock(part.column("text")), []
            runs = part.column("runs")
            for i in range(len(block)):
                data = block.data[block.offsets[i] : block.offsets[i + 1]]
                gone = np.zeros(len(data) + 1, np.int64)
                if runs[i].is_valid:
                    start, count = (runs[i].values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + count + WIDTH - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), [*[pa.int64()] * 3, pa.binary()])]
            yield pa.record_batch([part.column("named"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = known.join(runs, ["doc_id", "check"], "left").select("named", "text", "runs")
    return rows.mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    rows = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
