"""Keyed merges on Parquet tables: first-wins dedup, insert-if-absent, upsert, keyed edits.

Each merge is a pure function of (stored, batch) DataFrames; writing the result
is a separate, ordinary write to a new location, so a table that is being read
is never overwritten. Order-dependent rules (first valid row wins, last fetch
wins) use explicit ordering columns, never a bare ``dropDuplicates``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: tuple[str, ...] = ()) -> Column:
    """Equality on ``keys``; columns in ``null_safe`` compare nulls as equal."""
    conds = [
        (left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k])
        for k in keys
    ]
    return reduce(lambda a, b: a & b, conds)


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str], last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, largest) ``order_cols``.

    An aggregate rather than a window, so duplicates collapse map-side before
    the shuffle. Null keys group together, as in SQL GROUP BY.
    """
    payload = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    agg = df.groupBy(*keys).agg(pick(F.struct(*payload), F.struct(*order_cols)).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def absent_from(batch: DataFrame, stored: DataFrame, keys: list[str], null_safe: tuple[str, ...] = ()) -> DataFrame:
    """Batch rows whose key is not in ``stored`` (anti-join on the key columns only)."""
    stored_keys = stored.select(*keys)
    return batch.join(stored_keys, key_condition(batch, stored_keys, keys, null_safe), "left_anti")


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Type-1 upsert: matched keys take every batch value (nulls included), new keys are added.

    Adds ``action`` = inserted, updated or kept. ``batch`` must hold one row per key.
    """
    s = stored.select(*keys, *values).withColumn("_s", F.lit(True))
    b = batch.select(*keys, *[F.col(v).alias(f"_b_{v}") for v in values]).withColumn("_b", F.lit(True))
    j = s.join(b, keys, "full_outer")
    matched_batch = F.col("_b").isNotNull()
    out = j.select(
        *keys,
        *[F.when(matched_batch, F.col(f"_b_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(F.col("_s").isNull(), "inserted").when(matched_batch, "updated").otherwise("kept").alias("action"),
    )
    return out


def apply_keyed_edits(table: DataFrame, edits: DataFrame, keys: list[str], order_col: str, op_col: str = "op") -> DataFrame:
    """Apply create/edit/delete changes by key; the latest change per key wins.

    ``edits`` has the table's columns plus ``op`` ('create', 'edit', 'delete') and
    ``order_col``. Created and edited rows replace the stored row; deleted keys go.
    """
    latest = first_per_key(edits, keys, [order_col], last=True)
    kept = table.join(latest.select(*keys), keys, "left_anti")
    upserts = latest.where(F.col(op_col) != "delete").select(*table.columns)
    return kept.unionByName(upserts)
