"""Constraint checks, the configuration export and audit fields, and monthly prices against plain Python versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean

import pytest

import brute
from pricefold.functions.units import catalog_rows
from pricefold.plans import catalog, inputs, rates

SCALES = ["sf0.01", "odd"]
# Table, id, unique keys, references, required columns and longest texts.
RULES = [
    ("price_sources", "source_id", {"source_name": ["name"]}, {}, ["name", "last_update"], {"name": 255}),
    ("products", "product_id", {"product_name": ["name"]}, {}, ["name", "last_update"], {"name": 255}),
    ("locations", "location_id", {"location_name": ["name"]}, {}, ["name", "last_update"], {"name": 100, "region": 100}),
    ("measure_units", "unit_id", {"unit_code": ["code"]}, {}, ["code", "last_update"], {"code": 50, "description": 255}),
    ("currencies", "currency_id", {"currency_code": ["code"]}, {}, ["code", "name", "last_update"], {"code": 10, "name": 100}),
    ("product_inputs", "input_id", {"config": ["source_id", "product_id", "input_unit_id", "location_id"]},
     {"source_id": "price_sources", "product_id": "products", "input_currency_id": "currencies", "input_unit_id": "measure_units",
      "expected_unit_id": "measure_units", "location_id": "locations"},
     ["source_id", "product_id", "input_currency_id", "input_unit_id", "expected_unit_id", "input_quantity", "last_update"], {}),
    ("raw_prices", "raw_id", {"raw": ["source_id", "price_date", "product_config_id"]}, {"source_id": "price_sources", "product_config_id": "product_inputs"},
     ["source_id", "product_config_id", "price_date", "price_value", "last_update"], {"product_category": 100}),
    ("standard_prices", "std_id", {"standardized": ["source_id", "product_id", "location_id", "source_date"]},
     {"source_id": "price_sources", "product_id": "products", "location_id": "locations", "unit_id": "measure_units", "raw_data_id": "raw_prices"},
     ["source_id", "product_id", "source_date", "last_update"], {}),
]


@pytest.mark.parametrize("scale", SCALES)
def test_constraint_violations(spark, root, scale):
    folder = f"{root}/{scale}"
    tables = {name: brute.read(folder, name) for name, *_ in RULES}
    ids = {name: {r[key] for r in tables[name]} for name, key, *_ in RULES}
    want = set()
    for name, key, unique, refs, required, lengths in RULES:
        shared = {rule: Counter(tuple(r[c] for c in cols) for r in tables[name]) for rule, cols in unique.items()}
        same = Counter(r[key] for r in tables[name])
        for r in tables[name]:
            broken = [f"unique:{rule}" for rule, cols in unique.items() if shared[rule][tuple(r[c] for c in cols)] > 1]
            broken += ["primary_key:unique"] * (same[r[key]] > 1)
            broken += [f"foreign_key:{c}" for c, parent in refs.items() if r[c] is not None and r[c] not in ids[parent]]
            broken += [f"not_null:{c}" for c in required if r[c] is None] + [f"length:{c}" for c, n in lengths.items() if len(r[c] or "") > n]
            want |= {(name, r[key], rule) for rule in broken}
    got = list(map(tuple, catalog.constraint_violations(spark, folder).collect()))
    assert got and len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_input_data_export(spark, root, scale):
    folder = f"{root}/{scale}"
    got = {r.input_id: json.loads(r.record, parse_float=Decimal) for r in catalog.input_data_export(spark, folder).collect()}
    rows = brute.read(folder, "product_inputs")
    assert got.keys() == {r["input_id"] for r in rows}
    for r in rows:
        record = got[r["input_id"]]
        assert record.keys() == r.keys() and datetime.fromisoformat(record["last_update"]).replace(tzinfo=None) == r["last_update"]
        assert str(record["input_quantity"]) == str(r["input_quantity"])
        assert all(record[c] == v for c, v in r.items() if c not in ("last_update", "input_quantity"))


@pytest.mark.parametrize("scale", SCALES)
def test_config_audit_fields(spark, root, scale):
    folder = f"{root}/{scale}"
    stored = {r["input_id"] for r in brute.read(folder, "product_inputs")}
    new = {(r.kind, r.name): r.new_id for r in inputs.get_or_create_dimensions(spark, folder).collect()}
    want = brute.workbook_configs(folder, new)
    rows = inputs.config_audit_fields(spark, folder).collect()
    assert rows and {(r.source_id, r.product_id, r.input_unit_id, r.location_id): r.upload_on_pr for r in rows} == {k: bool(v[-1]) for k, v in want.items()}
    assert len({r.input_id for r in rows} - stored) == len(rows) and min(r.input_id for r in rows) > max(stored)
    assert {r.last_update for r in rows} == {datetime(2025, 7, 1)}


def dollar_rates(folder, usd):
    """A function of (currency, day): the last known rate to the dollar, None without one."""
    quoted = defaultdict(dict)
    for (day, base, currency), (rate, *_) in brute.daily_rates(folder).items():
        if base == usd:
            quoted[currency][day] = rate

    def rate(currency, day):
        while currency != usd and day not in quoted[currency]:
            day -= timedelta(1)
            if day < date(2018, 1, 1):
                return None
        return 1.0 if currency == usd else quoted[currency][day]

    return rate


@pytest.mark.parametrize("scale", SCALES)
def test_upload_price_feed(spark, root, scale):
    folder = f"{root}/{scale}"
    named = lambda table, key, name: {r[key]: r[name] for r in brute.read(folder, table)}
    sources, products, locations = (named(f"{x}s" if x != "source" else "price_sources", f"{x}_id", "name") for x in ("source", "product", "location"))
    currencies, units = named("currencies", "currency_id", "code"), named("measure_units", "unit_id", "code")
    rate = dollar_rates(folder, next(i for i, code in currencies.items() if code == "USD"))
    known = {unit.lower(): (category, factor) for category, unit, _, factor, _ in sorted(catalog_rows(), key=lambda r: -r[4])}
    last = {}
    for r in brute.read(folder, "raw_prices"):
        last[r["product_config_id"]] = max(last.get(r["product_config_id"], ()), (r["price_date"], -r["raw_id"], r["price_value"]))
    fetched = sorted((v for v in brute.quote_statuses(folder).values() if v[3] == "inserted"), key=lambda v: v[2])
    for _, config, day, _, q in fetched:
        if config not in last or day > last[config][0]:
            last[config] = (day, None, q["price_value"])
    want = {}
    for c in brute.read(folder, "product_inputs"):
        if c["upload_on_pr"] and c["input_id"] in last:
            day, _, price = last[c["input_id"]]
            dollars = rate(c["input_currency_id"], day)
            usd = float(price) / dollars if dollars else None
            given, expected = (known.get(brute.key(units.get(c[f"{x}_unit_id"]))) for x in ("input", "expected"))
            fits = given and expected and given[0] == expected[0] and c["input_quantity"] and usd is not None
            want[c["input_id"]] = (sources.get(c["source_id"]), products.get(c["product_id"]), locations.get(c["location_id"]), day, price, currencies.get(c["input_currency_id"]),
                                   units.get(c["expected_unit_id"]), usd, usd / (float(c["input_quantity"]) / given[1] * expected[1]) if fits else None)
    got = {r.input_id: tuple(r)[1:] for r in rates.upload_price_feed(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for i, values in want.items():
        assert got[i][:7] == values[:7]
        assert [x or 0 for x in got[i][7:]] == pytest.approx([x or 0 for x in values[7:]], rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_product_prices(spark, root, scale):
    folder = f"{root}/{scale}"
    configs = {c["input_id"]: c for c in brute.read(folder, "product_inputs")}
    units = {u["unit_id"]: u["code"] for u in brute.read(folder, "measure_units")}
    usd = next(c["currency_id"] for c in brute.read(folder, "currencies") if c["code"] == "USD")
    known = {unit.lower(): (base, factor) for _, unit, base, factor, _ in sorted(catalog_rows(), key=lambda r: -r[4])}
    rate = dollar_rates(folder, usd)
    groups = defaultdict(list)
    sources = {s["source_id"] for s in brute.read(folder, "price_sources")}
    for r in brute.read(folder, "raw_prices"):
        c = configs.get(r["product_config_id"])
        hit = known.get(brute.key(units.get(c["input_unit_id"]))) if c and c["source_id"] in sources else None
        if hit and c["input_quantity"] and (dollar := rate(c["input_currency_id"], r["price_date"])):
            price = float(r["price_value"]) / (float(c["input_quantity"]) / hit[1]) / dollar
            groups[c["product_id"], hit[0] or units[c["input_unit_id"]], r["price_date"].replace(day=1)].append((price, r["source_id"]))
    got = {(r.product_id, r.unit, r.month): r for r in rates.monthly_product_prices(spark, folder).collect()}
    assert got.keys() == groups.keys() and got
    for (product, unit, month), values in groups.items():
        prices, r = [p for p, _ in values], got[product, unit, month]
        before = groups.get((product, unit, (month - timedelta(1)).replace(day=1)))
        average = mean(p for p, _ in before) if before else None
        change = 100 * (mean(prices) / average - 1) if average else None
        assert (r.average_usd, r.lowest_usd, r.highest_usd) == pytest.approx((mean(prices), min(prices), max(prices)), rel=1e-9)
        assert (r.quotes, r.sources) == (len(prices), len({s for _, s in values}))
        assert r.change_pct == (None if change is None else pytest.approx(change, rel=1e-6, abs=1e-7))
