"""Mix sources to target weights by dealing equal blocks of words to them.

Sainte-Laguë apportionment turns each source's target into a whole number of blocks, first over
sources, then over the shards of a source. Within a shard, documents stand in a seeded order and
the quota takes words from its start, going round again when it asks for more than there is.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.session import new_table_path
from pricefold.sources.store import write_new

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 4 << 20


def targets(sizes: dict[str | None, int], weigh: Callable[[int], float], most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source: shares of all words by weight, none above ``most`` times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: weigh(i) for i, s in enumerate(order)}
    out: dict[str | None, float] = {s: 0.0 for s in order if not sizes[s]}
    left = float(sum(sizes.values()))
    free = [s for s in order if sizes[s]]
    while free:
        share = left / sum(weights[s] for s in free)
        full = [s for s in free if weights[s] * share > most * sizes[s]]
        for s in full or free:
            out[s] = float(most * sizes[s]) if full else weights[s] * share
        left -= sum(out[s] for s in full)
        free = [s for s in free if s not in out]
    return out


def apportion(claims: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: give each seat to the highest claim / (2 * seats held + 1); ties go to the first.

    All seats but a few are given at once, by a divisor just too high for them.
    """
    total = sum(claims)
    if not total or seats <= 0:
        return [0] * len(claims)
    divisor = total / seats
    held = [math.floor(c / divisor + 0.5) for c in claims]
    while sum(held) > seats:
        divisor *= 1 + max(1e-12, (sum(held) - seats) / (2 * seats))
        held = [math.floor(c / divisor + 0.5) for c in claims]
    order = [(-c / (2 * n + 1), i) for i, (c, n) in enumerate(zip(claims, held))]
    heapq.heapify(order)
    for _ in range(seats - sum(held)):
        best = order[0][1]
        held[best] += 1
        heapq.heapreplace(order, (-claims[best] / (2 * held[best] + 1), best))
    return held


def shard_quotas(shards: DataFrame, block_words: int) -> DataFrame:
    """Deal each source's blocks to its shards (source, shard, shard_size, blocks) by their size."""

    def dealt(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        given = apportion(rows["shard_size"].astype(float).tolist(), int(rows["blocks"].iloc[0]))
        quota = [min(n * block_words, MOST_REPEATS * size) for n, size in zip(given, rows["shard_size"].tolist())]
        return rows[["source", "shard", "shard_size"]].assign(quota=quota)

    return shards.groupBy("source").applyInPandas(dealt, "source string, shard long, shard_size long, quota long")


def mix_sources(
    docs: DataFrame, weigh: Callable[[int], float] = lambda i: 1 + i % 3, seed: int = 1, block_words: int = BLOCK_WORDS, key: str = "doc_id"
) -> DataFrame:
    """Per document: how many of its words the mix takes, and which.

    ``weigh`` gives the weight of the i-th source, sources standing in code-point order with null
    last. The mix takes the whole document ``passes`` times and then its first ``rest`` words, never
    more than three times its size. Texts without words have size 0 and are never taken.
    Repeated rows count each. One row per source reaches the driver; a source's shards, one for every
    four million words, get their quotas in a task. The column ``key`` is kept too.
    """
    spark, ids = docs.sparkSession, list(dict.fromkeys(["doc_id", key]))
    sized = docs.select(*ids, F.col("source").cast("string"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = write_new(sized, new_table_path(spark, "document_sizes"))
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(totals, weigh)
    names = list(wanted)

    # Plans and quotas are written, so that their true size decides how they are joined.
    shards = [max(1, math.ceil(totals[s] / SHARD_WORDS)) for s in names]
    blocks = apportion([wanted[s] for s in names], round(sum(wanted.values()) / block_words))
    plan = spark.createDataFrame(
        [(s, totals[s], wanted[s], *x) for s, *x in zip(names, shards, blocks)],
        "source string, source_size long, target double, shards int, blocks long",
    )
    plan = write_new(plan.coalesce(1), new_table_path(spark, "source_plan"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    dealt = sized.join(plan, same(sized, plan)).select(*ids, sized["source"], "size", "source_size", "target", "shards", "blocks")
    order = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    dealt = dealt.withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), "shards"))
    by_shard = dealt.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
    quota = write_new(shard_quotas(by_shard, block_words), new_table_path(spark, "shard_quotas"))

    before = Window.partitionBy("source", "shard").orderBy("order", *ids, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rows = placed.join(quota, same(placed, quota) & (placed["shard"] == quota["shard"]))
    passes = F.when(F.col("shard_size") > 0, F.expr("quota div shard_size")).otherwise(0)
    rest = F.when(F.col("shard_size") > 0, F.greatest(F.lit(0), F.least("size", F.expr("quota % shard_size") - F.col("before")))).otherwise(0)
    rows = rows.select(*ids, placed["source"], "size", "source_size", "target", passes.alias("passes"), rest.cast("long").alias("rest"))
    return rows.withColumn("taken", F.col("passes") * F.col("size") + F.col("rest"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of the mix: documents as often as taken, the last time cut to the words taken.

    ``key`` must tell documents apart and be in both tables.
    """
    taken = mix.filter("taken > 0").select(key, F.col("size").alias("_size"), F.col("passes").alias("_passes"), F.col("rest").alias("_rest"))
    rows = docs.join(taken, key)
    copies = F.col("_passes") + F.when(F.col("_rest") > 0, 1).otherwise(0)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    cut = (F.col("_copy") > F.col("_passes")) & (F.col("_rest") < F.col("_size"))
    text = F.when(cut, first_words(F.col("text"), F.col("_rest"))).otherwise(F.col("text"))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 1 : 2 : 3 mix of the sources takes from each document."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
