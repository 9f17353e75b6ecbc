"""Dense, deterministic surrogate ids assigned without a single-partition window.

Rows are hashed into buckets on their natural key; each bucket numbers its rows
by that key, and a per-bucket offset (a running sum over bucket sizes, one row
per bucket) turns the numbers into a gap-free global range. The result does
not depend on partitioning or task retries, so a recomputed partition gets the
same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_id(table: DataFrame, id_col: str) -> int:
    """One past the largest id of a table (1 for an empty table). One scalar aggregate."""
    top = table.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def assign_ids(df: DataFrame, id_col: str, order_cols: list[str], start: int, buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row by ``order_cols`` (which must be unique)."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order_cols]
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.to_json(F.struct(*cols))), F.lit(n)))
    numbered = hashed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_first() for c in cols]))
    )
    # Sizes come from the numbered rows, which are already partitioned by bucket:
    # the input is shuffled once and that shuffle is reused by both branches.
    sizes = numbered.groupBy("_bucket").agg(F.max("_rank").alias("_n"))
    # At most `n` rows: one per bucket, so this window and the broadcast stay small.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_rank") - 1).cast("bigint")).drop(
        "_bucket", "_rank", "_offset"
    )


def assign_ids_in_order(df: DataFrame, id_col: str, group_col: str, order_col: str, start: int) -> DataFrame:
    """Add ``id_col``: rows numbered from ``start``, group after group, by ``order_col`` (unique in a group).

    Groups are numbered by themselves; only one row per group meets in a single task.
    """
    sizes = df.groupBy(F.col(group_col).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_group", F.coalesce(before, F.lit(0)).alias("_offset"))
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(group_col).orderBy(order_col)))
    out = ranked.join(offsets, ranked[group_col].eqNullSafe(offsets["_group"]))
    return out.withColumn(id_col, (F.lit(start - 1) + F.col("_offset") + F.col("_rank")).cast("bigint")).drop("_group", "_rank", "_offset")
