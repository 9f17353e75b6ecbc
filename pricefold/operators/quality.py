"""Constraint checks over the stored tables, returned as a table of violations.

Parquet enforces no keys, so the declared rules are checked as jobs: duplicate
keys by aggregate and join-back (partial aggregation, so a hot key never lands
whole in one task before the count), references by anti-join to the parent,
required columns and lengths by predicates. Each violation is one row
(table_name, row_id, rule).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions.text import key
from pricefold.operators.merge import key_condition

OUT_COLS = ["table_name", "row_id", "rule"]


def _emit(df: DataFrame, table: str, id_col: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"), F.lit(rule).alias("rule"))


def duplicate_keys(df: DataFrame, table: str, id_col: str, keys: list[str], rule: str) -> DataFrame:
    """Every row whose key (nulls equal) is shared with another row."""
    dups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    cond = key_condition(df, dups, keys, null_safe=tuple(keys))
    return _emit(df.join(dups, cond, "left_semi"), table, id_col, rule)


# Per table: id column, unique keys (nulls equal), references (column -> parent table and id),
# required columns and maximum text lengths, as declared for the stored tables.
TABLE_RULES = {
    "price_sources": dict(id="source_id", unique={"source_name": ["name"]}, refs={},
                          required=["name", "last_update"], lengths={"name": 255}),
    "products": dict(id="product_id", unique={"product_name": ["name"]}, refs={},
                     required=["name", "last_update"], lengths={"name": 255}),
    "locations": dict(id="location_id", unique={"location_name": ["name"]}, refs={},
                      required=["name", "last_update"], lengths={"name": 100, "region": 100}),
    "measure_units": dict(id="unit_id", unique={"unit_code": ["code"]}, refs={},
                          required=["code", "last_update"], lengths={"code": 50, "description": 255}),
    "currencies": dict(id="currency_id", unique={"currency_code": ["code"]}, refs={},
                       required=["code", "name", "last_update"], lengths={"code": 10, "name": 100}),
    "product_inputs": dict(
        id="input_id",
        unique={"config": ["source_id", "product_id", "input_unit_id", "location_id"]},
        refs={"source_id": ("price_sources", "source_id"), "product_id": ("products", "product_id"),
              "input_currency_id": ("currencies", "currency_id"), "input_unit_id": ("measure_units", "unit_id"),
              "expected_unit_id": ("measure_units", "unit_id"), "location_id": ("locations", "location_id")},
        required=["source_id", "product_id", "input_currency_id", "input_unit_id", "expected_unit_id",
                  "input_quantity", "last_update"],
        lengths={},
    ),
    "raw_prices": dict(
        id="raw_id",
        unique={"raw": ["source_id", "price_date", "product_config_id"]},
        refs={"source_id": ("price_sources", "source_id"), "product_config_id": ("product_inputs", "input_id")},
        required=["source_id", "product_config_id", "price_date", "price_value", "last_update"],
        lengths={"product_category": 100},
    ),
    "standard_prices": dict(
        id="std_id",
        unique={"standardized": ["source_id", "product_id", "location_id", "source_date"]},
        refs={"source_id": ("price_sources", "source_id"), "product_id": ("products", "product_id"),
              "location_id": ("locations", "location_id"), "unit_id": ("measure_units", "unit_id"),
              "raw_data_id": ("raw_prices", "raw_id")},
        required=["source_id", "product_id", "source_date", "last_update"],
        lengths={},
    ),
}


def row_rules(t, table: str, spec: dict) -> DataFrame:
    """Row-local checks in one pass: null id, missing references, required columns, lengths.

    Each reference is a left join to the parent's distinct ids (AQE broadcasts
    small parents), so the table is read once for all of them.
    """
    df = t[table]
    checks = [F.when(F.col(spec["id"]).isNull(), F.lit("primary_key:not_null"))]
    for i, (col, (parent, pid)) in enumerate(spec["refs"].items()):
        ids = t[parent].select(F.col(pid).alias(f"_ref{i}")).where(F.col(f"_ref{i}").isNotNull()).distinct()
        df = df.join(ids, df[col] == ids[f"_ref{i}"], "left")
        checks.append(F.when(F.col(col).isNotNull() & F.col(f"_ref{i}").isNull(), F.lit(f"foreign_key:{col}")))
    checks += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec["required"]]
    checks += [F.when(F.char_length(c) > n, F.lit(f"length:{c}")) for c, n in spec["lengths"].items()]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"), F.col(spec["id"]).cast("bigint").alias("row_id"), F.explode(broken).alias("rule")
    )


def violations(t) -> DataFrame:
    """All rule violations of the stored dimension, configuration and price tables."""
    parts = []
    for table, spec in TABLE_RULES.items():
        df = t[table]
        parts.append(row_rules(t, table, spec))
        parts.append(duplicate_keys(df.where(F.col(spec["id"]).isNotNull()), table, spec["id"], [spec["id"]],
                                    "primary_key:unique"))
        for name, cols in spec["unique"].items():
            parts.append(duplicate_keys(df, table, spec["id"], cols, f"unique:{name}"))
    return reduce(DataFrame.unionByName, parts).distinct()


def name_collisions(t) -> DataFrame:
    """Distinct stored names that share a trimmed, lower-cased key."""
    parts = [
        t.products.select(F.lit("product").alias("kind"), key("name").alias("key"), F.col("product_id").alias("id")),
        t.price_sources.select(F.lit("source").alias("kind"), key("name").alias("key"), F.col("source_id").alias("id")),
        t.measure_units.select(F.lit("unit").alias("kind"), key("code").alias("key"), F.col("unit_id").alias("id")),
    ]
    names = reduce(DataFrame.unionByName, parts)
    g = names.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("names"), F.sort_array(F.collect_list("id")).alias("ids"))
    return g.where("names >= 2")
