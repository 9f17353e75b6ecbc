"""Reference SQL (DuckDB, stored tables as views) for the table-only rate jobs in :mod:`pricefold.plans.rates`."""

from __future__ import annotations

CURRENCY_BOOTSTRAP_NEEDED_SQL = """
SELECT count(*) > 0 AS has_rows, NOT (count(*) > 0) AS bootstrap FROM (SELECT 1 FROM currencies LIMIT 1)
"""

SCRAPE_CURRENCY_LIST_SQL = """
SELECT currency_id, code FROM currencies WHERE coalesce(need_to_scrape, false) AND code <> 'USD'
"""

FX_PAIR_RESOLUTION_SQL = """
WITH ids AS (SELECT code, min(currency_id) AS id FROM currencies GROUP BY code)
SELECT p.page_id, p.from_code, p.to_code, f.id AS from_currency_id, t.id AS to_currency_id,
       f.id IS NOT NULL AND t.id IS NOT NULL AS resolved
FROM fx_pages p LEFT JOIN ids f ON f.code = p.from_code LEFT JOIN ids t ON t.code = p.to_code
"""
