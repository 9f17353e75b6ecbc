"""Merges, USD prices and load outcome counts against row-by-row Python versions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

import brute
from pricefold.plans import inputs, prices, rates
from pricefold.sources.html import parse_select_options

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_raw_price_insert(spark, root, scale, scratch):
    folder = f"{root}/{scale}"
    stored = {(r["source_id"], r["product_config_id"], r["price_date"]): r for r in brute.read(folder, "raw_prices")}
    batch = {}
    for sid, cfg, day, status, q in sorted(brute.quote_statuses(folder).values(),
                                          key=lambda v: (v[4]["fetched_at"], v[4]["page_id"], v[4]["table_idx"], v[4]["row_idx"])):
        if status in ("inserted", "stored", "duplicate"):
            batch.setdefault((sid, cfg, day), (q["price_value"], q["product_category"] or None))
    rows = prices.raw_price_insert(spark, folder, target=scratch).collect()
    got = {(r.source_id, r.product_config_id, r.price_date): r for r in rows}
    assert len(rows) == len(got) == len(stored) + len(set(batch) - set(stored))
    for k, r in got.items():
        if k in stored:
            s = stored[k]
            assert (r.raw_id, r.price_value, r.product_category, r.inserted) == (s["raw_id"], s["price_value"], s["product_category"], False)
        else:
            assert (r.price_value, r.product_category, r.inserted) == (*batch[k], True)


@pytest.mark.parametrize("scale", SCALES)
def test_standard_price_insert(spark, root, scale, scratch):
    folder = f"{root}/{scale}"
    stored = brute.read(folder, "standard_prices")
    new = brute.standardized(folder)
    rows = prices.standard_price_insert(spark, folder, target=scratch).collect()
    assert len(rows) == len(stored) + len(new)
    assert Counter((r.std_id, r.raw_data_id) for r in rows if not r.inserted) == Counter((s["std_id"], s["raw_data_id"]) for s in stored)
    added = {(r.source_id, r.product_id, r.location_id, r.source_date): (r.raw_data_id, r.unit_id) for r in rows if r.inserted}
    assert added == {k: (v[0], v[1]) for k, v in new.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_fx_rate_upsert(spark, root, scale, scratch):
    folder = f"{root}/{scale}"
    cut = datetime(2025, 7, 5)
    rows = brute.rate_rows(folder)
    ids = {c["code"]: c["currency_id"] for c in brute.read(folder, "currencies")}

    def merged(keep):
        best = {}
        for (page_id, ri), (f, t, day, mn, av, mx, reason, fetched) in rows.items():
            if reason is None and f in ids and t in ids and keep(fetched):
                k, order = (day, ids[f], ids[t]), (fetched, page_id, ri)
                if k not in best or order > best[k][0]:
                    best[k] = (order, (av, mn, mx))
        return {k: v for k, (_, v) in best.items()}

    stored, batch = merged(lambda ts: ts < cut), merged(lambda ts: ts >= cut)
    got = {(r.rate_date, r.from_currency_id, r.to_currency_id): r for r in rates.fx_rate_upsert(spark, folder, target=scratch).collect()}
    assert got.keys() == stored.keys() | batch.keys()
    for k, r in got.items():
        want_action = "updated" if k in stored and k in batch else ("inserted" if k in batch else "kept")
        values = batch.get(k, stored.get(k))
        assert r.action == want_action, k
        for a, b in zip((r.average_rate, r.min_rate, r.max_rate), values):
            assert (a is None and b is None) or math.isclose(a, b), k


@pytest.mark.parametrize("scale", SCALES)
def test_currency_upsert(spark, root, scale, scratch):
    folder = f"{root}/{scale}"
    options = {}
    for p in sorted(brute.read(folder, "fx_pages"), key=lambda p: p["page_id"]):
        for value, text in parse_select_options(p["html"], "C1"):
            if value:
                options.setdefault(value, text)
    stored = {c["code"]: c for c in brute.read(folder, "currencies")}
    got = {r.code: r for r in rates.currency_upsert(spark, folder, target=scratch).collect()}
    assert got.keys() == stored.keys() | options.keys()
    top = max(c["currency_id"] for c in stored.values())
    for code, r in got.items():
        if code in stored:
            s = stored[code]
            assert (r.currency_id, r.need_to_scrape, r.added) == (s["currency_id"], s["need_to_scrape"], False)
            assert r.name == options.get(code, s["name"]) and r.changed == (code in options and options[code] != s["name"])
        else:
            assert r.added and not r.changed and r.need_to_scrape is False and r.currency_id > top
    assert len({r.currency_id for r in got.values()}) == len(got)


@pytest.mark.parametrize("scale", SCALES)
def test_usd_prices(spark, root, scale):
    folder = f"{root}/{scale}"
    codes = {c["currency_id"]: c["code"] for c in brute.read(folder, "currencies")}
    got = {(r.source_id, r.product_id, r.location_id, r.source_date): r for r in rates.usd_prices(spark, folder).collect()}
    daily = {(r.currency_id, r.day): r.rate for r in rates.daily_usd_rates(spark, folder).collect()}
    configs = {c["input_id"]: c for c in brute.read(folder, "product_inputs")}
    raw = {r["raw_id"]: r for r in brute.read(folder, "raw_prices")}
    new = brute.standardized(folder)
    assert got.keys() == new.keys()
    for k, (raw_id, _, price, ppbu) in new.items():
        cur = configs[raw[raw_id]["product_config_id"]]["input_currency_id"]
        rate = 1.0 if codes.get(cur) == "USD" else daily.get((cur, k[3]))
        r = got[k]
        if rate is None:
            assert (r.rate, r.price_usd, r.usd_per_base_unit) == (None, None, None), k
        else:
            assert math.isclose(r.rate, rate) and math.isclose(r.price_usd, float(price) / rate), k
            assert math.isclose(r.usd_per_base_unit, ppbu / rate), k


@pytest.mark.parametrize("scale", SCALES)
def test_usd_base_unit_prices(spark, root, scale):
    folder = f"{root}/{scale}"
    ids = {}
    for c in brute.read(folder, "currencies"):
        ids[c["code"]] = min(ids.get(c["code"], c["currency_id"]), c["currency_id"])
    daily = {(r.currency_id, r.day): r.rate for r in rates.daily_usd_rates(spark, folder).collect()}
    want = brute.base_unit_prices(folder)
    got = {(r.source_id, r.product_config_id, r.price_date): r for r in rates.usd_base_unit_prices(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (_, price, currency, _, ppbu) in want.items():
        rate = 1.0 if currency == "USD" else daily.get((ids.get(currency), k[2]))
        g = got[k]
        if rate is None:
            assert (g.rate, g.price_usd, g.usd_per_base_unit) == (None, None, None), k
            continue
        assert math.isclose(g.price_usd, float(price) / rate), k
        assert (ppbu is None and g.usd_per_base_unit is None) or math.isclose(g.usd_per_base_unit, ppbu / rate), k


@pytest.mark.parametrize("scale", SCALES)
def test_expected_unit_prices(spark, root, scale):
    from pricefold.functions.units import catalog_rows

    folder = f"{root}/{scale}"
    catalog = {}
    for category, unit, base, factor, prio in sorted(catalog_rows(), key=lambda r: r[4], reverse=True):
        catalog[unit.lower()] = (category, factor)
    codes = {u["unit_id"]: u["code"] for u in brute.read(folder, "measure_units")}
    configs = {c["input_id"]: c for c in brute.read(folder, "product_inputs")}
    raw = {r["raw_id"]: r for r in brute.read(folder, "raw_prices")}
    got = {r.raw_data_id: r for r in prices.expected_unit_prices(spark, folder).collect()}
    new = brute.standardized(folder)
    assert set(got) == {v[0] for v in new.values()}
    for raw_id, _, price, _ in new.values():
        c = configs[raw[raw_id]["product_config_id"]]
        cin = catalog.get(brute.key(codes.get(c["input_unit_id"])))
        cex = catalog.get(brute.key(codes.get(c["expected_unit_id"])))
        g = got[raw_id]
        assert g.expected_unit_id == c["expected_unit_id"]
        if cin and cex and cin[0] == cex[0]:
            qty = float(c["input_quantity"]) / cin[1] * cex[1]
            assert g.convertible and math.isclose(g.expected_quantity, qty)
            assert math.isclose(g.price_per_expected_unit, float(price) / qty)
        else:
            assert (g.convertible, g.expected_quantity, g.price_per_expected_unit) == (False, None, None)


@pytest.mark.parametrize("scale", SCALES)
def test_load_outcome_counts_add_up(spark, root, scale):
    folder = f"{root}/{scale}"
    got = {(r.load, r.status): (r.rows, r.succeeded) for r in inputs.load_outcome_counts(spark, folder).collect()}
    raw = Counter(v[3] for v in brute.quote_statuses(folder).values())
    assert {s: n for (load, s), (n, _) in got.items() if load == "raw"} == dict(raw)
    sheet_rows = len(brute.read(folder, "sheet_rows"))
    assert sum(n for (load, _), (n, _) in got.items() if load == "workbook") == sheet_rows
    configs = inputs.workbook_product_inputs(spark, folder).count()
    assert got.get(("workbook", "inserted"), (0, False))[0] == configs
    assert all(ok == (got.get((load, "inserted"), (0,))[0] > 0) for (load, _), (_, ok) in got.items())
