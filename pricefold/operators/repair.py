"""Merge stored rows that mean the same, and let whatever refers to them follow.

Groups are found by aggregates over their key, and only rows of a group with several members are
joined back, so a table without repeats is read but not moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.operators.merge import key_condition

REPORT_COLS = ["table_name", "row_id", "kept_id", "action"]


def repeated_rows(rows: DataFrame, table: str, id_col: str, keys: list[str], alike: tuple[str, ...] = ()) -> DataFrame:
    """Every row that shares its key (nulls equal) with one of a lower id, as table_name, row_id, kept_id, action.

    The action is ``merged``, or ``conflict`` where a column of ``alike`` differs from that of the lowest id.
    """
    group = rows.groupBy(*keys).agg(F.min(F.struct(id_col, *alike)).alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = rows.join(group, key_condition(rows, group, keys, null_safe=tuple(keys))).where(F.col(id_col) != F.col(f"_kept.{id_col}"))
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(F.col(f"_kept.{c}")) for c in alike], F.lit(True))
    return found.select(
        F.lit(table).alias("table_name"), rows[id_col].alias("row_id"), F.col(f"_kept.{id_col}").alias("kept_id"),
        F.when(same, "merged").otherwise("conflict").alias("action"),
    )


def follow(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """The rows with references to a merged row pointing to the one that stays."""
    moves = merged.select(F.col("row_id").alias("_from"), F.col("kept_id").alias("_to"))
    moved = rows.join(moves, rows[column] == moves["_from"], "left")
    return moved.withColumn(column, F.coalesce("_to", column)).select(*rows.columns)
