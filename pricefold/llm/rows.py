"""Telling rows apart where their ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.session import new_table_path
from pricefold.sources.store import write_new


def shared_ids(docs: DataFrame) -> DataFrame | None:
    """The values of ``doc_id`` that several rows have, and null if any row has it; None if there are none."""
    found = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count().filter("count > 1 or doc_id is null").select("doc_id")
    found = write_new(found, new_table_path(docs.sparkSession, "shared_ids"))
    return None if found.isEmpty() else found
