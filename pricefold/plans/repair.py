"""Repair of the stored tables: names that differ only in case or outer spaces become one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.text import key
from pricefold.operators.quality import TABLE_RULES
from pricefold.operators.repair import follow, repeated_rows
from pricefold.session import new_table_path
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables

NAMES = {"products": "name", "price_sources": "name", "measure_units": "code"}
# Parents before the tables that refer to them, each with the columns that a merge must not change.
KEYED = {"product_inputs": ("input_currency_id", "input_quantity"), "raw_prices": (), "standard_prices": ()}


def price_store_repair(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge names that differ only in case or outer spaces, then the rows that repeat a unique key because of it.

    The lowest id of a group stays, with its own values, and references to the others follow it. A configuration
    with another currency or quantity than the one that stays is listed as a ``conflict`` and stays
    too, since merging it would change what its prices mean. Rows without a name are left alone. The six repaired
    tables are written under ``target``; returned is one row per merged row and conflict. Repairing
    the repaired tables finds the conflicts only.
    """
    t = Tables(spark, folder)
    target = target or new_table_path(spark, "price_store")
    reports: dict[str, DataFrame] = {}
    for table in (*NAMES, *KEYED):
        rules, rows = TABLE_RULES[table], t[table]
        for column, (parent, _) in rules["refs"].items():
            if parent in reports:
                rows = follow(rows, column, reports[parent].where("action = 'merged'"))
        if table in NAMES:
            named = rows.select(rules["id"], key(NAMES[table]).alias("_key")).where(F.col("_key").isNotNull())
            found = repeated_rows(named, table, rules["id"], ["_key"])
        else:
            (unique,) = rules["unique"].values()
            found = repeated_rows(rows, table, rules["id"], unique, KEYED[table])
        # Written first, so that its true size decides how the tables that refer to it are joined.
        reports[table] = write_new(found, f"{target}/merges/{table}")
        gone = reports[table].where("action = 'merged'").select(F.col("row_id").alias(rules["id"]))
        write_new(rows.join(gone, rules["id"], "left_anti").select(*t[table].columns), f"{target}/{table}.parquet")
    return reduce(DataFrame.unionByName, reports.values())
