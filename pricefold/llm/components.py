"""Connected components of a large graph as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.session import new_table_path
from pricefold.sources.store import write_new


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has ``a`` and ``b``. Each round hangs the neighbours of a node on its smallest
    neighbour, first those above it, then those below it, until nothing changes. Each round is
    written to the shared folder, so a lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct()
    before = None
    while True:
        links = write_new(links, new_table_path(spark, "components"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select(F.col("root"), F.col("node"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        up = both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = down.union(least).distinct()
