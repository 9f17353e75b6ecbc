"""Plain-Python versions of the quote jobs, row by row, to check the Spark plans against.

They read the same Parquet tables with pyarrow and follow the rules literally:
loops, dicts and sorted lists instead of joins and aggregates.
"""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from pricefold.functions.units import catalog_rows
from pricefold.sources.html import parse_tables

REQUIRED = ("commodity", "sectors")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def key(s):
    return None if s is None else s.strip().lower()


def parse_price(text):
    if text is None:
        return None
    cleaned = re.sub(r"\s+", "", text.replace(",", ""))
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned):
        return None
    try:
        d = Decimal(cleaned).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 14:
        return None
    return d


def month_day(header: str):
    if any(header.lower() in r for r in REQUIRED):
        return None
    cleaned = re.sub(r"[%()]", "", header).strip()
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})", cleaned)
    if not m:
        return None
    try:
        date(2000, int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return int(m.group(1)), int(m.group(2))


def page_quotes(pages: list[dict]) -> list[dict]:
    """Target-day quotes of every page (one per page position)."""
    seen = set()
    out = []
    for p in pages:
        if p["html"] is None or p["page_id"] in seen:
            continue
        seen.add(p["page_id"])
        for t_idx, rows in enumerate(parse_tables(p["html"])):
            h = next((i for i, r in enumerate(rows) if any(key(c) in REQUIRED for c in r)), None)
            if h is None:
                continue
            headers = rows[h]
            kept = [
                (i, r) for i, r in enumerate(rows)
                if i > h and r and any(c.strip() for c in r) and len(r) <= len(headers)
            ]
            if not kept:
                continue
            target = next(
                (ci for ci, hd in enumerate(headers) if month_day(hd) == (p["page_date"].month, p["page_date"].day)),
                None,
            )
            if target is None:
                continue
            keys = [key(x) for x in headers]
            pc = keys.index("commodity") if "commodity" in keys else None
            sc = keys.index("sectors") if "sectors" in keys else None

            def cell(r, i):
                return r[i] if i is not None and i < len(r) else None

            for ri, r in kept:
                text = cell(r, target)
                out.append(dict(
                    page_id=p["page_id"], table_idx=t_idx, row_idx=ri, source=p["source"], fetched_at=p["fetched_at"],
                    status=p["status"], product=cell(r, pc), product_category=cell(r, sc), price_text=text,
                    price_value=parse_price(text), price_date=p["page_date"],
                ))
    return out


def product_map(folder: str) -> dict:
    products = {r["product_id"]: r["name"] for r in read(folder, "products")}
    sources = {r["source_id"] for r in read(folder, "price_sources")}
    best: dict = {}
    for c in read(folder, "product_inputs"):
        if c["product_id"] not in products or c["source_id"] not in sources:
            continue
        k = (c["source_id"], key(products[c["product_id"]]))
        best[k] = max(best.get(k, c["input_id"]), c["input_id"])
    return best


def source_ids(folder: str) -> dict:
    out: dict = {}
    for s in read(folder, "price_sources"):
        k = key(s["name"])
        out[k] = min(out.get(k, s["source_id"]), s["source_id"])
    return out


def quote_statuses(folder: str) -> dict:
    """(page_id, table_idx, row_idx) -> (source_id, config, price_date, status)."""
    quotes = [q for q in page_quotes(read(folder, "price_pages")) if q["status"] == 200]
    sources, pmap = source_ids(folder), product_map(folder)
    stored = {(r["source_id"], r["product_config_id"], r["price_date"]) for r in read(folder, "raw_prices")}
    quotes.sort(key=lambda q: (q["fetched_at"], q["page_id"], q["table_idx"], q["row_idx"]))
    taken = set()
    out = {}
    for q in quotes:
        sid = sources.get(key(q["source"]))
        cfg = pmap.get((sid, key(q["product"]))) if sid is not None else None
        k = (sid, cfg, q["price_date"])
        if sid is None:
            status = "unknown_source"
        elif cfg is None:
            status = "unknown_product"
        elif q["price_value"] is None:
            status = "bad_price"
        elif k in stored:
            status = "stored"
        elif k in taken:
            status = "duplicate"
        else:
            status = "inserted"
            taken.add(k)
        out[(q["page_id"], q["table_idx"], q["row_idx"])] = (sid, cfg, q["price_date"], status, q)
    return out


def base_unit_prices(folder: str) -> dict:
    """(source_id, config, day) -> (product, price, currency, final_unit, price_per_base_unit)."""
    quotes = [q for q in page_quotes(read(folder, "price_pages")) if q["status"] == 200]
    sources, pmap = source_ids(folder), product_map(folder)
    quotes.sort(key=lambda q: (q["fetched_at"], q["page_id"], q["table_idx"], q["row_idx"]))
    first: dict = {}
    for q in quotes:
        sid = sources.get(key(q["source"]))
        cfg = pmap.get((sid, key(q["product"]))) if sid is not None else None
        if sid is None or cfg is None or q["price_value"] is None:
            continue
        first.setdefault((sid, cfg, q["price_date"]), q["price_value"])
    configs = {c["input_id"]: c for c in read(folder, "product_inputs")}
    names = {r["product_id"]: r["name"] for r in read(folder, "products")}
    codes = {r["currency_id"]: r["code"] for r in read(folder, "currencies")}
    units = {r["unit_id"]: r["code"] for r in read(folder, "measure_units")}
    catalog = {}
    for category, unit, base, factor, prio in sorted(catalog_rows(), key=lambda r: r[4], reverse=True):
        catalog[unit.lower()] = (base, factor)
    out = {}
    for (sid, cfg, day), price in first.items():
        c = configs[cfg]
        code = units.get(c["input_unit_id"])
        hit = catalog.get(key(code)) if code is not None else None
        qty = float(c["input_quantity"])
        if hit is None:
            final, ppbu = None, None
        else:
            final = hit[0] if hit[0] is not None else code
            ppbu = float(price) / (qty / hit[1]) if qty else None
        out[(sid, cfg, day)] = (names.get(c["product_id"]), price, codes.get(c["input_currency_id"]), final, ppbu)
    return out


RATE_REQUIRED = ("date", "%", "min", "average", "max", "first", "last")
_NUMBER = re.compile(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan|inf|infinity)", re.I)


def _float(text):
    """(value, failed) for a rate cell; an absent cell is (None, False)."""
    if text is None:
        return None, False
    if _NUMBER.fullmatch(text.strip()):
        return float(text), False
    return None, True


def rate_rows(folder: str) -> dict:
    """(page_id, (table_idx, row_idx)) -> (from, to, rate_date, min, avg, max, reason, fetched_at)."""
    from datetime import datetime

    out = {}
    for p in read(folder, "fx_pages"):
        for ti, rows in enumerate(parse_tables(p["html"])):
            h = next((i for i, r in enumerate(rows) if any(key(c) in RATE_REQUIRED for c in r)), None)
            if h is None:
                continue
            headers = [key(x) for x in rows[h]]
            kept = [(i, r) for i, r in enumerate(rows) if i > h and r and len(r) <= len(headers)]
            idx = {n: (headers.index(n) if n in headers else None) for n in ("date", "min", "average", "max")}

            def cell(r, n):
                i = idx[n]
                return r[i] if i is not None and i < len(r) else None

            for ri, r in kept:
                words = (cell(r, "date") or "").split()
                try:
                    day = datetime.strptime(" ".join(words[1:]), "%d %B %Y").date()
                except ValueError:
                    day = None
                (mn, bmn), (av, bav), (mx, bmx) = (_float(cell(r, n)) for n in ("min", "average", "max"))
                if day is None:
                    reason = "bad_date"
                elif bmn or bav or bmx:
                    reason = "bad_number"
                elif av is None or av != av:
                    reason = "no_average"
                else:
                    reason = None
                out[(p["page_id"], (ti, ri))] = (p["from_code"], p["to_code"], day, mn, av, mx, reason, p["fetched_at"])
    return out


def daily_rates(folder: str) -> dict:
    """(rate_date, from_id, to_id) -> (average, min, max), the latest fetch winning."""
    ids = {}
    for c in read(folder, "currencies"):
        ids[c["code"]] = min(ids.get(c["code"], c["currency_id"]), c["currency_id"])
    best: dict = {}
    for (page_id, ri), (f, t, day, mn, av, mx, reason, fetched) in rate_rows(folder).items():
        if reason is not None or f not in ids or t not in ids:
            continue
        k = (day, ids[f], ids[t])
        order = (fetched, page_id, ri)
        if k not in best or order > best[k][0]:
            best[k] = (order, (av, mn, mx))
    return {k: v for k, (_, v) in best.items()}


def standardized(folder: str, raw_rows: list[dict] | None = None) -> dict:
    """Appended standardized rows: (source, product, location, day) -> (raw_id, unit_id, price, ppbu).

    ``raw_rows`` defaults to the stored raw table.
    """
    configs = {c["input_id"]: c for c in read(folder, "product_inputs")}
    units = read(folder, "measure_units")
    code_of = {u["unit_id"]: u["code"] for u in units}
    id_of: dict = {}
    for u in units:
        k = key(u["code"])
        id_of[k] = min(id_of.get(k, u["unit_id"]), u["unit_id"])
    catalog = {}
    for category, unit, base, factor, prio in sorted(catalog_rows(), key=lambda r: r[4], reverse=True):
        catalog[unit.lower()] = (base, factor)
    stored = {(r["source_id"], r["product_id"], r["location_id"], r["source_date"]) for r in read(folder, "standard_prices")}
    out: dict = {}
    for r in sorted(read(folder, "raw_prices") if raw_rows is None else raw_rows, key=lambda r: r["raw_id"]):
        c = configs.get(r["product_config_id"])
        if c is None:
            continue
        code = code_of.get(c["input_unit_id"])
        hit = catalog.get(key(code)) if code is not None else None
        qty = float(c["input_quantity"])
        if hit is None:
            continue
        final = hit[0] if hit[0] is not None else code
        unit_id = id_of.get(key(final))
        if unit_id is None:
            continue
        k = (r["source_id"], c["product_id"], c["location_id"], r["price_date"])
        if k in stored or k in out:
            continue
        out[k] = (r["raw_id"], unit_id, r["price_value"], float(r["price_value"]) / (qty / hit[1]) if qty else None)
    return out


def workbook_configs(folder: str, new_ids: dict) -> dict:
    """Appended configs: (source, product, unit, location) -> (file, row, currency, quantity, flag).

    ``new_ids`` maps ("product" | "source", name) to the id the load gave it.
    """
    def clean(v):
        v = None if v is None else v.strip()
        return v or None

    products = {p["name"]: p["product_id"] for p in read(folder, "products")}
    sources = {}
    for s in read(folder, "price_sources"):
        sources[key(s["name"])] = min(sources.get(key(s["name"]), s["source_id"]), s["source_id"])
    for (kind, name), i in new_ids.items():
        (products if kind == "product" else sources)[name] = i
    locations = {r["name"]: r["location_id"] for r in read(folder, "locations")}
    currencies = {r["code"]: r["currency_id"] for r in read(folder, "currencies")}
    units = {r["code"]: r["unit_id"] for r in read(folder, "measure_units")}
    stored = {(c["source_id"], c["product_id"], c["input_unit_id"], c["location_id"]) for c in read(folder, "product_inputs")}
    rows = {(r["file_name"], r["row_num"]): r for r in read(folder, "sheet_rows")}
    out: dict = {}
    for (f, n), r in sorted(rows.items()):
        product = clean(r["product"])
        q = (r["current_quantity"] or "").strip()
        try:
            quantity = float(q) if _NUMBER.fullmatch(q) and q.lower() not in ("nan",) else None
        except ValueError:
            quantity = None
        if product is None or quantity is None or quantity != quantity:
            continue
        loc, cur, unit = (clean(r[c]) for c in ("location", "current_currency", "current_unit"))
        if clean(r["source"]) is None or loc not in locations or cur not in currencies or unit not in units:
            continue
        k = (sources[key(clean(r["source"]))], products[product], units[unit], locations[loc])
        if k in stored or k in out:
            continue
        flag = (r["upload_on_pr"] or "").strip().lower() == "true"
        out[k] = (f, n, currencies[cur], quantity, flag)
    return out
