"""Readable listings, the JSON export and table checks over the stored tables.

Listings are left joins from a fact or configuration table to its small
dimensions; AQE broadcasts the dimensions when their measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators import quality as QC
from pricefold.plans.sql_text import key_sql
from pricefold.sources.tables import Tables


def _names(df: DataFrame, id_col: str, name_col: str, as_id: str, as_name: str) -> DataFrame:
    return df.select(F.col(id_col).alias(as_id), F.col(name_col).alias(as_name))


def input_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every product configuration with its source, product, currency, unit and location names."""
    t = Tables(spark, folder)
    j = (
        t.product_inputs.join(_names(t.price_sources, "source_id", "name", "source_id", "source"), "source_id", "left")
        .join(_names(t.products, "product_id", "name", "product_id", "product"), "product_id", "left")
        .join(_names(t.currencies, "currency_id", "code", "input_currency_id", "currency"), "input_currency_id", "left")
        .join(_names(t.measure_units, "unit_id", "code", "input_unit_id", "unit"), "input_unit_id", "left")
        .join(_names(t.locations, "location_id", "name", "location_id", "location"), "location_id", "left")
    )
    return j.select("input_id", "source", "product", "input_quantity", "currency", "unit", "location", "last_update")


def raw_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw prices with source, product and location names reached through the configuration."""
    t = Tables(spark, folder)
    cfg = t.product_inputs.select(F.col("input_id").alias("product_config_id"), "product_id", "location_id")
    j = (
        t.raw_prices.join(_names(t.price_sources, "source_id", "name", "source_id", "source"), "source_id", "left")
        .join(cfg, "product_config_id", "left")
        .join(_names(t.products, "product_id", "name", "product_id", "product"), "product_id", "left")
        .join(_names(t.locations, "location_id", "name", "location_id", "location"), "location_id", "left")
    )
    return j.select("raw_id", "source", "price_date", "product", "location", "price_value", "product_category", "last_update")


def standard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Stored standardized prices with source, product, location and unit names."""
    t = Tables(spark, folder)
    j = (
        t.standard_prices.join(_names(t.price_sources, "source_id", "name", "source_id", "source"), "source_id", "left")
        .join(_names(t.products, "product_id", "name", "product_id", "product"), "product_id", "left")
        .join(_names(t.locations, "location_id", "name", "location_id", "location"), "location_id", "left")
        .join(_names(t.measure_units, "unit_id", "code", "unit_id", "unit"), "unit_id", "left")
    )
    return j.select("std_id", "source", "product", "location", "unit", "price_usd", "source_date", "last_update")


def source_config_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Each source with its URL template and override window."""
    s = Tables(spark, folder).price_sources
    return s.select(
        "source_id", "name", "base_url", "start_date", "end_date",
        (F.col("start_date").isNotNull() | F.col("end_date").isNotNull()).alias("has_override"), "last_update",
    )


def input_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every product configuration as one JSON record, nulls kept, as the data interface serves it."""
    p = Tables(spark, folder).product_inputs
    record = F.to_json(F.struct(*[F.col(c) for c in p.columns]), {"ignoreNullFields": "false"})
    return p.select("input_id", record.alias("record"))


def metadata_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Sources, products, locations, units and currencies in one listing of ids, names and details."""
    t = Tables(spark, folder)
    none = F.lit(None).cast("string")
    parts = [
        t.price_sources.select(F.lit("source").alias("kind"), F.col("source_id").alias("id"), "name", none.alias("detail"), "last_update"),
        t.products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "name", none.alias("detail"), "last_update"),
        t.locations.select(F.lit("location").alias("kind"), F.col("location_id").alias("id"), "name", F.col("region").alias("detail"), "last_update"),
        t.measure_units.select(F.lit("unit").alias("kind"), F.col("unit_id").alias("id"), F.col("code").alias("name"),
                               F.col("description").alias("detail"), "last_update"),
        t.currencies.select(F.lit("currency").alias("kind"), F.col("currency_id").alias("id"), F.col("code").alias("name"),
                            F.col("name").alias("detail"), "last_update"),
    ]
    return reduce(DataFrame.unionByName, parts)


def standardize_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Raw prices with no standardized row yet, counted by source and month."""
    t = Tables(spark, folder)
    done = t.standard_prices.select(F.col("raw_data_id").alias("raw_id")).where(F.col("raw_id").isNotNull())
    pending = t.raw_prices.select("raw_id", "source_id", "price_date").join(done, "raw_id", "left_anti")
    return pending.groupBy("source_id", F.trunc("price_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("pending"), F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row that breaks a declared key, reference, required column or length."""
    return QC.violations(Tables(spark, folder))


def normalized_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names that become the same join key after trimming and lower-casing."""
    return QC.name_collisions(Tables(spark, folder))


# --- reference SQL (DuckDB, tables as views) -------------------------------------------

INPUT_LISTING_SQL = """
SELECT i.input_id, s.name AS source, p.name AS product, i.input_quantity, c.code AS currency,
       u.code AS unit, l.name AS location, i.last_update
FROM product_inputs i
LEFT JOIN price_sources s ON s.source_id = i.source_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN currencies c ON c.currency_id = i.input_currency_id
LEFT JOIN measure_units u ON u.unit_id = i.input_unit_id
LEFT JOIN locations l ON l.location_id = i.location_id
"""

RAW_LISTING_SQL = """
SELECT r.raw_id, s.name AS source, r.price_date, p.name AS product, l.name AS location,
       r.price_value, r.product_category, r.last_update
FROM raw_prices r
LEFT JOIN price_sources s ON s.source_id = r.source_id
LEFT JOIN product_inputs i ON i.input_id = r.product_config_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN locations l ON l.location_id = i.location_id
"""

STANDARD_LISTING_SQL = """
SELECT d.std_id, s.name AS source, p.name AS product, l.name AS location, u.code AS unit,
       d.price_usd, d.source_date, d.last_update
FROM standard_prices d
LEFT JOIN price_sources s ON s.source_id = d.source_id
LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN locations l ON l.location_id = d.location_id
LEFT JOIN measure_units u ON u.unit_id = d.unit_id
"""

SOURCE_CONFIG_LISTING_SQL = """
SELECT source_id, name, base_url, start_date, end_date,
       (start_date IS NOT NULL OR end_date IS NOT NULL) AS has_override, last_update
FROM price_sources
"""

METADATA_LISTINGS_SQL = """
SELECT 'source' AS kind, source_id AS id, name, NULL::VARCHAR AS detail, last_update FROM price_sources
UNION ALL SELECT 'product', product_id, name, NULL, last_update FROM products
UNION ALL SELECT 'location', location_id, name, region, last_update FROM locations
UNION ALL SELECT 'unit', unit_id, code, description, last_update FROM measure_units
UNION ALL SELECT 'currency', currency_id, code, name, last_update FROM currencies
"""

STANDARDIZE_BACKLOG_SQL = """
SELECT source_id, date_trunc('month', price_date)::DATE AS month, count(*) AS pending,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM raw_prices r
WHERE NOT EXISTS (SELECT 1 FROM standard_prices d WHERE d.raw_data_id = r.raw_id)
GROUP BY ALL
"""

NORMALIZED_NAME_COLLISIONS_SQL = f"""
WITH names AS (
  SELECT 'product' AS kind, {key_sql('name')} AS key, product_id AS id FROM products
  UNION ALL SELECT 'source', {key_sql('name')}, source_id FROM price_sources
  UNION ALL SELECT 'unit', {key_sql('code')}, unit_id FROM measure_units
)
SELECT kind, key, count(*) AS names, list_sort(list(id)) AS ids
FROM names GROUP BY kind, key HAVING count(*) >= 2
"""
