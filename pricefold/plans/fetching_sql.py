"""Reference SQL (DuckDB, stored tables as views) for the fetch-planning jobs in :mod:`pricefold.plans.fetching`."""

from __future__ import annotations

from pricefold.plans.sql_text import key_sql

_WINDOWS = """
SELECT s.source_id,
       CASE WHEN s.start_date IS NOT NULL THEN s.start_date::DATE
            WHEN m.latest IS NOT NULL THEN m.latest ELSE DATE '2025-01-01' END AS window_start,
       CASE WHEN s.start_date IS NOT NULL THEN coalesce(s.end_date::DATE, DATE '2025-07-01')
            ELSE DATE '2025-07-01' END AS window_end,
       CASE WHEN s.start_date IS NOT NULL THEN 'override'
            WHEN m.latest IS NOT NULL THEN 'high_water' ELSE 'default' END AS rule
FROM price_sources s
LEFT JOIN (SELECT source_id, max(source_date) AS latest FROM standard_prices GROUP BY source_id) m USING (source_id)
"""

EXTRACTION_WINDOWS_SQL = f"""
SELECT source_id, window_start, window_end, rule, window_start > window_end AS empty FROM ({_WINDOWS})
"""

_REQUESTS = f"""
SELECT w.source_id, d::DATE AS request_date,
       replace(s.base_url, 'REPLACEDATEHERE', strftime(d, '%Y-%m%d')) AS url
FROM ({_WINDOWS}) w
JOIN price_sources s USING (source_id),
LATERAL (SELECT unnest(generate_series(w.window_start::TIMESTAMP, w.window_end::TIMESTAMP, INTERVAL 1 DAY)) AS d)
WHERE w.window_start <= w.window_end
"""

DAILY_FETCH_REQUESTS_SQL = _REQUESTS

UNFETCHED_REQUESTS_SQL = f"""
WITH pages AS (
  SELECT DISTINCT page_id, {key_sql('source')} AS skey, page_date,
         coalesce(status = 200 AND html IS NOT NULL, false) AS ok
  FROM price_pages
), per_day AS (
  SELECT skey, page_date, bool_or(ok) AS any_ok, count(*) FILTER (WHERE NOT ok) AS failed
  FROM pages GROUP BY skey, page_date
)
SELECT r.source_id, r.request_date, r.url, coalesce(p.failed, 0)::BIGINT AS failed_attempts
FROM ({_REQUESTS}) r
JOIN price_sources s USING (source_id)
LEFT JOIN per_day p ON p.skey = {key_sql('s.name')} AND p.page_date = r.request_date
WHERE NOT coalesce(p.any_ok, false)
"""

STANDARD_HIGH_WATER_MARKS_SQL = """
SELECT source_id, max(source_date) AS latest_date, count(*) AS rows FROM standard_prices GROUP BY source_id
"""

LATEST_PAGE_PER_DAY_SQL = f"""
WITH p AS (SELECT *, {key_sql('source')} AS skey FROM price_pages),
f AS (SELECT skey, page_date, url, count(DISTINCT page_id) AS fetches FROM p GROUP BY skey, page_date, url),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY skey, page_date, url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM p WHERE status = 200 AND html IS NOT NULL
)
SELECT ok.page_id, ok.skey AS source, ok.page_date, ok.url, ok.fetched_at, ok.status, ok.attempts, ok.html, f.fetches
FROM ok JOIN f USING (skey, page_date, url) WHERE ok.rn = 1
"""
