"""Replaying a log of create, edit and delete changes on a table.

The changes of a row take effect in the order they were made. Whether the row
exists just before a change follows from the last create or delete before it, so
one window over each row's changes settles which are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.merge import first_per_key

EDIT_ORDER = ["edited_at", "edit_id"]


def judge_edits(edits: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """Complete ``refused``, the reason why a change has no effect (null when it has one).

    ``edits`` already names a reason for changes that are wrong in themselves. Added here are
    ``row_exists`` for a create and ``row_missing`` for an edit or delete.
    """
    touched = edits.select(id_col).distinct()
    present = stored.select(id_col).join(touched, id_col, "left_semi").distinct().withColumn("_stored", F.lit(True))
    creates = F.col("action") == "create"
    settles = F.when(F.col("refused").isNull() & F.col("action").isin("create", "delete"), creates)
    before = Window.partitionBy(id_col).orderBy(*EDIT_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last(settles, ignorenulls=True).over(before), F.col("_stored"), F.lit(False))
    judged = edits.join(present, id_col, "left").withColumn("_exists", exists)
    reason = F.coalesce(
        "refused", F.when(creates & F.col("_exists"), "row_exists"), F.when(~creates & ~F.col("_exists"), "row_missing")
    )
    return judged.withColumn("refused", reason).drop("_stored", "_exists")


def apply_edits(stored: DataFrame, judged: DataFrame, id_col: str) -> DataFrame:
    """The table after its accepted changes; ``judged`` carries the table's columns."""
    values = judged.where(F.col("refused").isNull()).select(*stored.columns, "action", *EDIT_ORDER)
    last = first_per_key(values, [id_col], EDIT_ORDER, last=True)
    untouched = stored.join(last.select(id_col), id_col, "left_anti")
    return untouched.unionByName(last.where("action != 'delete'").select(*stored.columns))
