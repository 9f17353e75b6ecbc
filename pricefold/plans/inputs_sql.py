"""Reference SQL (DuckDB, stored tables as views) for the workbook-row jobs in :mod:`pricefold.plans.inputs`."""

from __future__ import annotations

from pricefold.plans.sql_text import key_sql, ustrip_sql


def _clean(col: str) -> str:
    return f"nullif({ustrip_sql(col)}, '')"


_QTY = f"TRY_CAST({ustrip_sql('current_quantity')} AS DOUBLE)"

CLEAN_SHEET_ROWS_SQL = f"""
SELECT file_name, row_num, product, location, source, currency, unit, quantity, flag,
       CASE WHEN product IS NULL THEN 'blank_product' WHEN quantity IS NULL THEN 'bad_quantity' ELSE 'ok' END AS status
FROM (
  SELECT file_name, row_num, {_clean('product')} AS product, {_clean('location')} AS location,
         {_clean('source')} AS source, {_clean('current_currency')} AS currency, {_clean('current_unit')} AS unit,
         CASE WHEN isnan({_QTY}) THEN NULL ELSE {_QTY} END AS quantity,
         coalesce({key_sql('upload_on_pr')} = 'true', false) AS flag
  FROM sheet_rows
)
"""

RULE_NUMBER_FORMAT_SQL = f"""
SELECT file_name, row_num, value, CASE WHEN value IS NULL AND current_quantity IS NOT NULL THEN current_quantity END AS original
FROM (SELECT *, CASE WHEN isnan({_QTY}) THEN NULL ELSE round({_QTY}, 2) END AS value FROM sheet_rows)
"""

RULE_STRING_FORMAT_SQL = f"""
SELECT file_name, row_num, {key_sql('product')} AS value FROM sheet_rows
"""

COLUMN_SUBSTRING_RENAME_SQL = """
SELECT file_name, row_num, product, location, source, current_currency AS currency_code, current_unit AS unit_code,
       current_quantity AS quantity, upload_on_pr AS upload_flag
FROM sheet_rows
"""
