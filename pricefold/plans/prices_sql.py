"""Reference SQL (DuckDB, stored tables as views) for the table-only price jobs in :mod:`pricefold.plans.prices`."""

from __future__ import annotations

from pricefold.plans.sql_text import catalog_values_sql, key_sql

PRODUCT_MAP_SQL = f"""
SELECT i.source_id, {key_sql('p.name')} AS name_key, max(i.input_id) AS product_config_id, count(*) AS configs
FROM product_inputs i
JOIN products p ON p.product_id = i.product_id
JOIN price_sources s ON s.source_id = i.source_id
GROUP BY i.source_id, {key_sql('p.name')}
"""

RAW_PRICE_ENRICHED_SQL = """
SELECT r.raw_id, r.source_id, i.product_id, r.price_date, r.price_value, r.product_category, r.product_config_id,
       i.input_currency_id, c.code AS expected_currency_code, i.input_unit_id, u.code AS expected_unit_code,
       i.input_quantity, i.location_id
FROM raw_prices r
JOIN product_inputs i ON i.input_id = r.product_config_id
JOIN price_sources s ON s.source_id = i.source_id
LEFT JOIN currencies c ON c.currency_id = i.input_currency_id
LEFT JOIN measure_units u ON u.unit_id = i.input_unit_id
"""

UNIT_FACTORS_SQL = f"""
SELECT u.unit_id, u.code, cat.category,
       CASE WHEN cat.unit IS NOT NULL THEN coalesce(cat.base_unit, u.code) END AS base_unit, cat.factor
FROM measure_units u
LEFT JOIN {catalog_values_sql()} ON lower(cat.unit) = {key_sql('u.code')}
"""

_CONVERTED = f"""
SELECT e.*, cat.factor, cat.base_unit
FROM ({RAW_PRICE_ENRICHED_SQL}) e
LEFT JOIN {catalog_values_sql()} ON lower(cat.unit) = {key_sql('e.expected_unit_code')}
"""

UNIT_CONVERSION_SQL = f"""
SELECT raw_id, expected_unit_code,
       CASE WHEN factor IS NOT NULL THEN coalesce(base_unit, expected_unit_code) END AS final_unit_code,
       input_quantity::DOUBLE / factor AS base_quantity,
       price_value::DOUBLE * (input_quantity::DOUBLE / factor) AS si_price_value,
       CASE WHEN input_quantity <> 0 THEN price_value::DOUBLE / (input_quantity::DOUBLE / factor) END AS price_per_base_unit
FROM ({_CONVERTED})
"""

BASE_UNIT_IDS_SQL = f"""
WITH ids AS (SELECT {key_sql('code')} AS k, min(unit_id) AS unit_id FROM measure_units GROUP BY 1)
SELECT c.raw_id, c.final_unit_code, ids.unit_id, ids.unit_id IS NULL AS skipped
FROM ({UNIT_CONVERSION_SQL}) c
LEFT JOIN ids ON ids.k = {key_sql('c.final_unit_code')}
"""

SOURCE_RAW_PRICES_SQL = f"""
SELECT r.raw_id, r.source_id, r.product_config_id, r.price_date, r.price_value, r.product_category, r.last_update
FROM raw_prices r JOIN price_sources s ON s.source_id = r.source_id
WHERE s.name = {key_sql("'  Meridian Commodity Desk '")}
"""

CONVERSION_INPUT_CHECK_SQL = f"""
SELECT raw_id,
       list_filter([CASE WHEN price_value IS NULL THEN 'price_value' END,
                    CASE WHEN expected_unit_code IS NULL THEN 'expected_unit_code' END,
                    CASE WHEN input_quantity IS NULL THEN 'input_quantity' END], lambda x: x IS NOT NULL) AS missing
FROM ({RAW_PRICE_ENRICHED_SQL})
WHERE price_value IS NULL OR expected_unit_code IS NULL OR input_quantity IS NULL
"""
