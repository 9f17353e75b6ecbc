"""More Spark jobs against row-by-row Python versions built on the helpers in ``brute``."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

import brute
from pricefold.plans import fetching, prices, rates
from pricefold.sources.html import parse_select_options

SCALES = ["sf0.01", "odd"]


def quote_tables(folder):
    """(page, table) -> (page row, headers, kept rows) for every quote table with a kept row."""
    out = {}
    for p in brute.read(folder, "price_pages"):
        if p["html"] is None:
            continue
        for t_idx, rows in enumerate(brute.parse_tables(p["html"])):
            h = next((i for i, r in enumerate(rows) if any(brute.key(c) in brute.REQUIRED for c in r)), None)
            if h is None:
                continue
            headers = rows[h]
            kept = [(i, r) for i, r in enumerate(rows) if i > h and r and any(c.strip() for c in r) and len(r) <= len(headers)]
            if kept:
                out[(p["page_id"], t_idx)] = (p, headers, kept)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_quote_table_rows_and_wide_rows(spark, root, scale):
    folder = f"{root}/{scale}"
    long_form, wide = {}, {}
    for (pid, t), (_, headers, kept) in quote_tables(folder).items():
        keys = [brute.key(x) for x in headers]
        for ri, r in kept:
            for ci, h in enumerate(headers):
                long_form[(pid, t, ri, ci)] = (h, r[ci] if ci < len(r) else None)
            wide[(pid, t, ri)] = tuple(
                (r[keys.index(n)] if keys.index(n) < len(r) else None) if n in keys else None
                for n in ("commodity", "sectors", "change")
            )
    got = {(r.page_id, r.table_idx, r.row_idx, r.col_idx): (r.header, r.value)
           for r in prices.quote_table_rows(spark, folder).collect()}
    assert got == long_form
    got_wide = {(r.page_id, r.table_idx, r.row_idx): (r.commodity, r.sectors, r.change)
                for r in prices.page_tables_wide(spark, folder).collect()}
    assert got_wide == wide


@pytest.mark.parametrize("scale", SCALES)
def test_header_day_columns_and_price_cells(spark, root, scale):
    folder = f"{root}/{scale}"
    days, cells = {}, {}
    for (pid, t), (p, headers, kept) in quote_tables(folder).items():
        target = None
        for ci, h in enumerate(headers):
            md = brute.month_day(h)
            if md is None:
                continue
            is_target = target is None and md == (p["page_date"].month, p["page_date"].day)
            if is_target:
                target = ci
            days[(pid, t, ci)] = (h, md[0], md[1], is_target)
            for ri, r in kept:
                text = r[ci] if ci < len(r) else None
                cells[(pid, t, ri, ci)] = (text, brute.parse_price(text))
    got = {(r.page_id, r.table_idx, r.col_idx): (r.header, r.month, r.day, r.is_target)
           for r in prices.header_day_columns(spark, folder).collect()}
    assert got == days
    got_cells = {(r.page_id, r.table_idx, r.row_idx, r.col_idx): (r.text, r.parsed)
                 for r in prices.quote_price_parse(spark, folder).collect()}
    assert got_cells == cells


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_outcome_counts(spark, root, scale):
    folder = f"{root}/{scale}"
    pages = {p["page_id"]: p for p in brute.read(folder, "price_pages")}
    quoted = {q["page_id"] for q in brute.page_quotes(list(pages.values()))}
    groups = defaultdict(list)
    for p in pages.values():
        failed = p["html"] is None or p["status"] != 200
        outcome = "failed" if failed else ("no_table" if p["page_id"] not in quoted else "loaded")
        groups[(brute.key(p["source"]), outcome)].append(p)
    want = {k: (len(v), len({p["page_date"] for p in v}), max(p["attempts"] for p in v)) for k, v in groups.items()}
    got = {(r.source, r.outcome): (r.pages, r.page_days, r.max_attempts)
           for r in fetching.fetch_outcome_counts(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_currency_options(spark, root, scale):
    folder = f"{root}/{scale}"
    first = {}
    for p in sorted(brute.read(folder, "fx_pages"), key=lambda p: p["page_id"]):
        for value, text in parse_select_options(p["html"], "C1"):
            if value:
                first.setdefault(value, text)
    assert {r.code: r.name for r in rates.currency_options(spark, folder).collect()} == first


@pytest.mark.parametrize("scale", SCALES)
def test_daily_usd_rates_and_load_outcomes(spark, root, scale):
    folder = f"{root}/{scale}"
    usd = min(c["currency_id"] for c in brute.read(folder, "currencies") if c["code"] == "USD")
    by_currency = defaultdict(dict)
    for (day, f, t), (avg, _, _) in brute.daily_rates(folder).items():
        if f == usd:
            by_currency[t][day] = avg
    want = {}
    end = date(2025, 6, 30)
    for cur, rates_by_day in by_currency.items():
        day, last = min(rates_by_day), None
        while day <= end:
            if day in rates_by_day:
                last = day
            want[(cur, day)] = (rates_by_day[last], last, day != last)
            day += timedelta(days=1)
    got = {(r.currency_id, r.day): (r.rate, r.rate_date_used, r.carried) for r in rates.daily_usd_rates(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (rate, used, carried) in want.items():
        assert math.isclose(got[k][0], rate) and got[k][1:] == (used, carried), k

    codes = {c["code"] for c in brute.read(folder, "currencies")}
    pair_ok = {p["page_id"]: p["from_code"] in codes and p["to_code"] in codes for p in brute.read(folder, "fx_pages")}
    counts = defaultdict(int)
    for (page_id, _), row in brute.rate_rows(folder).items():
        reason = row[6]
        counts[(page_id, reason or ("accepted" if pair_ok[page_id] else "unknown_pair"))] += 1
    got_counts = {(r.page_id, r.outcome): r.rows for r in rates.fx_load_outcomes(spark, folder).collect()}
    assert got_counts == dict(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_page_per_day_matches(spark, root, scale):
    groups: dict = {}
    for p in brute.read(f"{root}/{scale}", "price_pages"):
        groups.setdefault((brute.key(p["source"]), p["page_date"], p["url"]), []).append(p)
    want = {}
    for k, pages in groups.items():
        landed = [p for p in pages if p["status"] == 200 and p["html"] is not None]
        if landed:
            last = max(landed, key=lambda p: (p["fetched_at"], p["page_id"]))
            want[k] = (last["page_id"], last["fetched_at"], last["html"], len({p["page_id"] for p in pages}))
    rows = fetching.latest_page_per_day(spark, f"{root}/{scale}").collect()
    assert len(rows) == len(want)
    assert {(r.source, r.page_date, r.url): (r.page_id, r.fetched_at, r.html, r.fetches) for r in rows} == want
