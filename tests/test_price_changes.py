"""Logged price changes, corrections, revisions and successive runs against row-by-row versions over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

import brute
from pricefold.operators import quotes as Q
from pricefold.plans import corrections, prices, runs
from pricefold.sources.html import page_tables
from pricefold.sources.tables import Tables

SCALES = ["sf0.01", "odd"]


def replay(folder: str):
    """Both price tables after the log of changes, and the ids of the changes that were refused."""
    tables = {name: {r[i]: r for r in brute.read(folder, name)} for name, i in (("raw_prices", "raw_id"), ("standard_prices", "std_id"))}
    ids = {name: {r[i] for r in brute.read(folder, name)} for name, i in (
        ("price_sources", "source_id"), ("product_inputs", "input_id"), ("products", "product_id"),
        ("locations", "location_id"), ("measure_units", "unit_id"))}
    refused = set()
    for e in sorted(brute.read(folder, "price_edits"), key=lambda e: (e["edited_at"], e["edit_id"])):
        raw = e["raw_id"] is not None
        table = tables["raw_prices" if raw else "standard_prices"]
        row_id = e["raw_id"] if raw else e["std_id"]
        ok = raw != (e["std_id"] is not None) and e["action"] in ("create", "edit", "delete")
        ok = ok and (e["action"] == "create") != (row_id in table)
        if ok and e["action"] != "delete":
            needed = ["source_id", "price_date", *(["product_config_id", "price"] if raw else ["product_id"])]
            refs = {"source_id": "price_sources", **({"product_config_id": "product_inputs"} if raw else
                    {"product_id": "products", "location_id": "locations", "unit_id": "measure_units"})}
            ok = all(e[c] is not None for c in needed) and all(e[c] is None or e[c] in ids[t] for c, t in refs.items())
        if not ok:
            refused.add(e["edit_id"])
        elif e["action"] == "delete":
            del table[row_id]
        else:
            table[row_id] = {**e, "price_value": e["price"], "price_usd": e["price"], "source_date": e["price_date"]}
    return tables["raw_prices"], tables["standard_prices"], refused


@pytest.mark.parametrize("scale", SCALES)
def test_logged_changes_match(spark, root, scale, scratch):
    folder = f"{root}/{scale}"
    raw, standard, refused = replay(folder)
    raw_keys = Counter((r["source_id"], r["price_date"], r["product_config_id"]) for r in raw.values())
    std_keys = Counter((r["source_id"], r["product_id"], r["location_id"], r["source_date"]) for r in standard.values())
    expected = {("raw_prices", i): (r["source_id"], r["price_date"], r["price_value"], None,
                                    raw_keys[r["source_id"], r["price_date"], r["product_config_id"]] > 1) for i, r in raw.items()}
    expected |= {("standard_prices", i): (r["source_id"], r["source_date"], r["price_usd"], r["raw_data_id"] if r["raw_data_id"] in raw else None,
                                          std_keys[r["source_id"], r["product_id"], r["location_id"], r["source_date"]] > 1)
                 for i, r in standard.items()}
    rows = corrections.stored_price_edits(spark, folder, target=scratch).collect()
    got = {(r.table_name, r.row_id): (r.source_id, r.price_date, r.price, r.raw_data_id, r.conflict) for r in rows}
    assert len(rows) == len(got) and got == expected
    listed = spark.read.parquet(f"{scratch}/refused_edits").collect()
    assert {r.edit_id for r in listed} == refused and all(r.refused for r in listed)


@pytest.mark.parametrize("scale", SCALES)
def test_corrected_prices_need_no_second_correction(spark, root, scale, scratch):
    folder = f"{root}/{scale}"
    found = corrections.standard_price_corrections(spark, folder, target=f"{scratch}/a").collect()
    raw, standard, _ = replay(folder)
    configs = {c["input_id"]: c for c in brute.read(folder, "product_inputs")}
    moved = set()
    for i, s in standard.items():
        r = raw.get(s["raw_data_id"])
        if r and r["product_config_id"] in configs:
            c = configs[r["product_config_id"]]
            if (s["source_id"], s["source_date"], s["product_id"], s["location_id"]) != (r["source_id"], r["price_date"], c["product_id"], c["location_id"]):
                moved.add(i)
    by_key = {"source_id", "source_date", "product_id", "location_id"}
    assert found and {r.std_id for r in found if by_key & set(r.changed)} == moved
    edited = spark.read.parquet(f"{scratch}/a/edited/raw_prices"), spark.read.parquet(f"{scratch}/a/standard_prices")
    assert edited[1].count() == len(standard)
    assert corrections.correct_standard_prices(spark, Tables(spark, folder), *edited, f"{scratch}/b").isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_ignored_revisions_match(spark, root, scale):
    folder = f"{root}/{scale}"
    stored = {}
    for r in sorted(brute.read(folder, "raw_prices"), key=lambda r: -r["raw_id"]):
        stored[r["source_id"], r["product_config_id"], r["price_date"]] = r["price_value"]
    quotes = defaultdict(list)
    for position, (source, config, day, status, q) in brute.quote_statuses(folder).items():
        if status in ("stored", "duplicate", "inserted"):
            quotes[source, config, day].append((q["fetched_at"], *position, q["price_value"]))
    expected = {}
    for k, found in quotes.items():
        kept, latest = stored.get(k, min(found)[-1]), max(found)
        if kept != latest[-1]:
            expected[k] = (kept, latest[-1], latest[1], k in stored)
    got = {(r.source_id, r.product_config_id, r.price_date): (r.kept_price, r.latest_price, r.page_id, r.stored)
           for r in prices.ignored_price_revisions(spark, folder).collect()}
    assert got == expected and got


def test_later_runs_start_from_published_rows(spark, root, scratch):
    folder = f"{root}/sf0.01"
    days = [date(2025, 4, 30), date(2025, 5, 31), date(2025, 5, 31)]
    rows = runs.successive_daily_runs(spark, folder, days[:2], target=f"{scratch}/a").collect()
    last = {r["source_id"]: r["source_date"] for r in sorted(brute.read(folder, "standard_prices"), key=lambda r: r["source_date"])}
    first_run = spark.read.parquet(f"{scratch}/a/2025-04-30/standard/standard_appended")
    for r in first_run.collect():
        last[r.source_id] = max(last.get(r.source_id, r.source_date), r.source_date)
    second = {r.source_id: r for r in rows if r.run_day == days[1]}
    assert second and all(r.window_start == last.get(s, date(2025, 1, 1)) for s, r in second.items())
    assert sum(r.standard_added for r in rows if r.run_day == days[0]) == first_run.count() > 0
    pages = {p["page_id"]: p for p in brute.read(folder, "price_pages")}.values()
    names = {s["source_id"]: brute.key(s["name"]) for s in brute.read(folder, "price_sources")}
    for r in rows:
        assert r.pages == sum(brute.key(p["source"]) == names[r.source_id] and r.window_start <= p["page_date"] <= r.window_end
                              and p["fetched_at"].date() <= r.run_day for p in pages)


# Left price, right price, stated change, status.
CHANGES = [
    ("100.00", "102.00", "2.00%", "agrees"), ("102.00", "100.00", "2.00%", "agrees"), ("10.00", "102.00", "2.00%", "differs"),
    ("1,000", "1,010", "1%", "agrees"), ("100.0", "100.0", "0.11%", "differs"), ("100.0", "100.0", "0.10%", "agrees"),
    ("-", "100", "1%", "unchecked"), ("0", "100", "1%", "unchecked"), ("100", "100", "", "unchecked"),
]


def test_stated_changes(spark):
    # A quote table made up for the test.
    cells = "".join(f"<tr><td>Tin</td><td>Metal</td><td>{a}</td><td>{b}</td><td>{c}</td></tr>" for a, b, c, _ in CHANGES)
    html = f"<table><tr><th>Commodity<th>Sectors<th>04-01<th>04-02<th>CHANGE</tr>{cells}</table>"
    pages = spark.createDataFrame([(1, date(2025, 4, 2), html)], "page_id bigint, page_date date, html string")
    got = {r.row_idx: r.status for r in Q.change_checks(Q.quote_tables(page_tables(pages))).collect()}
    assert got == {i: status for i, (*_, status) in enumerate(CHANGES, 1)}


def test_a_change_without_an_action_is_refused(spark, root, scratch):
    t = Tables(spark, f"{root}/sf0.001")
    stored = t.raw_prices.orderBy("raw_id").first()
    columns = {"edit_id": 1, "edited_at": datetime(2025, 6, 1), "raw_id": stored.raw_id}
    t._cache["price_edits"] = spark.createDataFrame([tuple(columns.get(c) for c in t.price_edits.columns)], t.price_edits.schema)
    edited = corrections.edit_prices(t, scratch)
    assert [tuple(r) for r in edited.refused.collect()] == [(1, "unknown_action")]
    assert edited.raw.where(f"raw_id = {stored.raw_id}").collect() == [stored]
