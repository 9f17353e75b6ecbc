"""Store repair, the price backfill and the check of configured units against plain Python versions over whole tables."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from pricefold.functions.units import catalog_rows
from pricefold.plans import backfill, remarks, repair
from pricefold.sources.tables import SCHEMAS
from pricefold.sources.workbook import FIELDS, input_rows

SCALES = ["sf0.01", "odd"]
IDS = {"products": "product_id", "price_sources": "source_id", "measure_units": "unit_id", "product_inputs": "input_id",
       "raw_prices": "raw_id", "standard_prices": "std_id"}
KEYS = {"product_inputs": ("source_id", "product_id", "input_unit_id", "location_id"), "raw_prices": ("source_id", "product_config_id", "price_date"),
        "standard_prices": ("source_id", "product_id", "location_id", "source_date")}
PARENTS = {"source_id": "price_sources", "product_id": "products", "input_unit_id": "measure_units", "expected_unit_id": "measure_units",
           "unit_id": "measure_units", "product_config_id": "product_inputs", "raw_data_id": "raw_prices"}


def repaired(folder: str) -> tuple[dict, dict]:
    """The report (table, row) -> (kept, action) and the repaired rows of each table by id."""
    report, out, moved = {}, {}, {name: {} for name in IDS}
    for table, id_col in IDS.items():
        first, out[table] = {}, {}
        for row in sorted(brute.read(folder, table), key=lambda r: r[id_col]):
            row |= {c: moved[p].get(row[c], row[c]) for c, p in PARENTS.items() if c in row and c != id_col}
            k = tuple(row[c] for c in KEYS[table]) if table in KEYS else brute.key(row.get("name", row.get("code")))
            kept = first.setdefault(k, row)
            same = table != "product_inputs" or all(kept[c] == row[c] for c in ("input_currency_id", "input_quantity"))
            if kept is not row:
                report[table, row[id_col]] = (kept[id_col], "merged" if same else "conflict")
            if kept is row or not same:
                out[table][row[id_col]] = row
            else:
                moved[table][row[id_col]] = kept[id_col]
    return report, out


def report_of(rows) -> dict:
    out = {(r.table_name, r.row_id): (r.kept_id, r.action) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_repair_matches(spark, root, scale, scratch):
    report, tables = repaired(f"{root}/{scale}")
    assert report_of(repair.price_store_repair(spark, f"{root}/{scale}", target=scratch).collect()) == report
    for table, id_col in IDS.items():
        assert {r[id_col]: r for r in brute.read(scratch, table)} == tables[table]
    assert repair.price_store_repair(spark, scratch).isEmpty()


def small_store(spark, folder: str) -> None:
    """A made-up store whose names and units repeat, so that configurations, prices and references do too."""
    now, one = datetime(2025, 1, 1), Decimal("1.0000")
    config = lambda i, source, product, unit, quantity: (i, source, None, product, True, 1, unit, unit, Decimal(quantity), None, now)
    rows = {
        "products": [(1, "Urea", now), (2, " UREA ", now), (3, "Tin", now)],
        "price_sources": [(1, "Desk", None, None, None, now), (2, "desk ", None, None, None, now)],
        "measure_units": [(1, "kg", None, now), (2, "KG", None, now)],
        "product_inputs": [config(1, 1, 1, 1, 1), config(2, 2, 2, 2, 1), config(3, 2, 1, 1, 50), config(4, 1, 3, 2, 1)],
        "raw_prices": [(1, 1, 1, date(2025, 1, 1), one, None, now), (2, 2, 2, date(2025, 1, 1), one * 2, None, now),
                       (3, 2, 3, date(2025, 1, 1), one, None, now), (4, 2, 2, date(2025, 1, 2), one, None, now)],
        "standard_prices": [(1, 2, 2, None, one, 2, one, date(2025, 1, 1), 2, now), (2, 1, 1, None, one, 1, one, date(2025, 1, 1), 1, now)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_repair_follows_references_and_keeps_conflicts(spark, scratch):
    small_store(spark, f"{scratch}/in")
    got = report_of(repair.price_store_repair(spark, f"{scratch}/in", target=f"{scratch}/out").collect())
    conflict = {("product_inputs", 3): (1, "conflict")}
    assert got == conflict | {
        ("products", 2): (1, "merged"), ("price_sources", 2): (1, "merged"), ("measure_units", 2): (1, "merged"),
        ("product_inputs", 2): (1, "merged"), ("raw_prices", 2): (1, "merged"), ("standard_prices", 2): (1, "merged"),
    }
    assert {r["raw_id"]: r["product_config_id"] for r in brute.read(f"{scratch}/out", "raw_prices")} == {1: 1, 3: 3, 4: 1}
    (left,) = brute.read(f"{scratch}/out", "standard_prices")
    assert [left[c] for c in ("std_id", "source_id", "product_id", "unit_id", "raw_data_id")] == [1, 1, 1, 1, 1]
    assert report_of(repair.price_store_repair(spark, f"{scratch}/out").collect()) == conflict


def stated_units(folder: str) -> dict:
    """input_id -> the row that the check of its configuration gives."""
    names = {s["source_id"]: brute.key(s["name"]) for s in brute.read(folder, "price_sources")}
    products = {p["product_id"]: brute.key(p["name"]) for p in brute.read(folder, "products")}
    codes = {c["currency_id"]: brute.key(c["code"]) for c in brute.read(folder, "currencies")}
    units = {u["unit_id"]: u["code"] for u in brute.read(folder, "measure_units")}
    catalog = {unit.lower(): ((base or unit).lower(), factor) for _, unit, base, factor, _ in sorted(catalog_rows(), key=lambda r: -r[4])}
    pair = lambda v: isinstance(v, dict) and all(isinstance(v.get(f), str) for f in ("weight", "price"))
    last: dict = {}
    for r in sorted(brute.read(folder, "remarks"), key=lambda r: (r["noted_on"], r["remark_id"])):
        try:
            reply = json.loads(r["reply"] or "")
        except ValueError:
            continue
        if isinstance(reply, dict) and pair(reply.get("default")) and isinstance(reply.get("commodities"), dict) and all(map(pair, reply["commodities"].values())):
            last[brute.key(r["source"])] = (r["remark_id"], reply)
    out = {}
    for c in brute.read(folder, "product_inputs"):
        remark, reply = last.get(names.get(c["source_id"]), (None, None))
        weight = price = ratio = None
        if reply:
            name = products.get(c["product_id"]) or ""
            fits = [k for k in reply["commodities"] if name == brute.key(k) or name.startswith(brute.key(k) + " ")]
            own = reply["commodities"][min(fits, key=lambda k: (-len(brute.key(k)), k))] if fits else {}
            weight, price = (own.get(f) or reply["default"][f] for f in ("weight", "price"))
        mine, theirs = catalog.get(brute.key(units.get(c["input_unit_id"]))), catalog.get(brute.key(weight))
        if mine and theirs and mine[0] == theirs[0]:
            ratio = float(c["input_quantity"]) / mine[1] * theirs[1]
        unit = "unknown" if not (mine and theirs) else "agrees" if ratio is not None and abs(ratio - 1) <= 0.001 else "differs"
        known = brute.key(price) in codes.values() and price is not None
        currency = "unknown" if not known else "agrees" if codes.get(c["input_currency_id"]) == brute.key(price) else "differs"
        out[c["input_id"]] = (remark, weight, price, ratio, unit, currency)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_configured_units_match(spark, root, scale):
    want = stated_units(f"{root}/{scale}")
    rows = remarks.configured_unit_check(spark, f"{root}/{scale}").collect()
    assert len(rows) == len(want)
    for r in rows:
        remark, weight, price, ratio, unit, currency = want[r.input_id]
        assert (r.remark_id, r.stated_unit, r.stated_currency, r.unit_status, r.currency_status) == (remark, weight, price, unit, currency)
        assert r.unit_ratio == (None if ratio is None else pytest.approx(ratio))


def test_configured_units_by_rule(spark, scratch):
    """Made-up remarks: the latest valid one counts, the longest commodity wins, and blanks fall back to the default."""
    small_store(spark, scratch)
    now = datetime(2025, 1, 1)
    reply = lambda default, **named: json.dumps({"default": dict(zip(("weight", "price"), default)), "commodities": {k: dict(zip(("weight", "price"), v)) for k, v in named.items()}})
    kept = reply(("g", "usd"), **{"ure": ("t", "EUR"), "Urea": ("KG ", ""), "UREA": ("lb", "EUR"), "urea prilled": ("t", "EUR")})
    notes = [(1, "DESK", date(2025, 1, 1), "", reply(("t", "EUR"))), (2, " desk", date(2025, 1, 2), "", kept), (3, "desk", date(2025, 1, 3), "", "none")]
    spark.createDataFrame(notes, SCHEMAS["remarks"]).write.parquet(f"{scratch}/remarks.parquet")
    spark.createDataFrame([(1, "USD", "Dollar", True, now)], SCHEMAS["currencies"]).write.parquet(f"{scratch}/currencies.parquet")
    got = {r.input_id: tuple(r)[1:] for r in remarks.configured_unit_check(spark, scratch).collect()}
    assert got[1] == got[2] == (2, "lb", "EUR", pytest.approx(2.20462), "differs", "unknown")
    assert got[4] == (2, "g", "usd", pytest.approx(1000), "differs", "agrees")


def copy_table(name: str, folder: str, out: str) -> None:
    """Copy a stored table's rows without its file's rights, so that a read-only table can be replaced in ``out``."""
    shutil.copyfile(f"{folder}/{name}.parquet", f"{out}/{name}.parquet")


def publish(folder: str, target: str, out: str) -> None:
    """The stored tables of ``folder`` with all rows that a backfill wrote under ``target``."""
    added = {"products": "workbooks/products_appended", "price_sources": "workbooks/sources_appended", "product_inputs": "workbooks/product_inputs_appended",
             "raw_prices": "raw/raw_appended", "standard_prices": "standard/standard_appended"}
    os.makedirs(out)
    for name in (*added, "locations", "currencies", "measure_units", "price_pages", "workbook_files"):
        if name not in added:
            copy_table(name, folder, out)
            continue
        stored = pq.read_table(f"{folder}/{name}.parquet")
        new = pq.read_table(f"{target}/{added[name]}").to_pylist()
        rows = stored.to_pylist() + [{c: r.get(c) for c in stored.column_names} for r in new]
        pq.write_table(pa.Table.from_pylist(rows, stored.schema), f"{out}/{name}.parquet")


def test_backfill_matches(spark, root, scratch):
    folder, target, after = f"{root}/sf0.01", f"{scratch}/load", f"{scratch}/after"
    rows = backfill.workbook_price_backfill(spark, folder, target=target).collect()
    publish(folder, target, after)

    # Configurations: the first row of each key in upload order, numbered in that order above the stored ones.
    files = sorted(brute.read(folder, "workbook_files"), key=lambda f: (f["uploaded_at"], f["file_id"]))
    sheet = [dict(zip(("file_name", "row_num", *FIELDS), (f"{i:06}", *row))) for i, f in enumerate(files) for row in input_rows(f["content"])]
    before = f"{scratch}/before"
    shutil.copytree(after, before)
    for name in ("products", "price_sources", "product_inputs"):
        copy_table(name, folder, before)
    pq.write_table(pa.Table.from_pylist(sheet), f"{before}/sheet_rows.parquet")
    top = {name: max(r[IDS[name]] for r in brute.read(folder, name)) for name in IDS}
    new_ids = {("product", r["name"]): r["product_id"] for r in brute.read(after, "products") if r["product_id"] > top["products"]}
    new_ids |= {("source", r["name"]): r["source_id"] for r in brute.read(after, "price_sources") if r["source_id"] > top["price_sources"]}
    wanted = brute.workbook_configs(before, new_ids)
    configs = {c["input_id"]: c for c in brute.read(after, "product_inputs") if c["input_id"] > top["product_inputs"]}
    in_order = sorted(wanted, key=lambda k: wanted[k][:2])
    assert [tuple(configs[i][c] for c in KEYS["product_inputs"]) for i in sorted(configs)] == in_order
    assert sorted(configs) == list(range(top["product_inputs"] + 1, top["product_inputs"] + 1 + len(wanted)))

    # Prices: what the landed pages quote for these configurations and the stored tables lack.
    copy_table("raw_prices", folder, before)
    for name in ("products", "price_sources", "product_inputs"):
        copy_table(name, after, before)
    copy_table("standard_prices", folder, before)
    quotes = {(s, c, day): q for s, c, day, status, q in brute.quote_statuses(before).values() if status == "inserted" and c in configs}
    raw = {r["raw_id"]: r for r in brute.read(after, "raw_prices")}
    standard = {raw_id for raw_id, *_ in brute.standardized(before, list(raw.values())).values()}
    sources = {s["source_id"]: s["name"] for s in brute.read(after, "price_sources")}
    products = {p["product_id"]: p["name"] for p in brute.read(after, "products")}
    per_unit = brute.base_unit_prices(before)
    expected = Counter()
    for raw_id, r in raw.items():
        k = (r["source_id"], r["product_config_id"], r["price_date"])
        if raw_id > top["raw_prices"] and k in quotes:
            c = configs[r["product_config_id"]]
            expected[sources[k[0]], products[c["product_id"]], c["location_id"], c["input_unit_id"], k[2], quotes[k]["price_value"], per_unit[k][3], raw_id in standard] += 1
    assert len(quotes) == expected.total() > 0
    assert Counter((*tuple(r)[:7], r.standardized) for r in rows) == expected
    assert backfill.workbook_price_backfill(spark, after).isEmpty()
