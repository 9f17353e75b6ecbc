"""Writing job outputs: each write goes to a new location and is read back from there.

Reading the written files back cuts the lineage, so later steps (and task
retries after a lost executor) start from durable data rather than recomputing
the fetch or parse stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, then read it back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created when absent)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
