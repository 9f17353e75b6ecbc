"""Fetch retries over a fake transport, and keyed admin edits."""

from __future__ import annotations

from datetime import datetime

from pricefold.operators.merge import apply_keyed_edits
from pricefold.sources.fetch import fetch_one, fetch_pages


def fake(responses):
    """A transport answering from a list per URL (made up for the test); exceptions are raised."""
    calls = {}

    def get(url):
        i = calls.get(url, 0)
        calls[url] = i + 1
        r = responses[url][min(i, len(responses[url]) - 1)]
        if isinstance(r, Exception):
            raise r
        return r

    return get, calls


def test_retries_transient_failures_with_clamped_waits():
    get, calls = fake({
        "ok": [(200, "<p>x</p>")],
        "flaky": [(503, ""), TimeoutError("slow"), (200, "body")],
        "gone": [(404, "")],
        "down": [TimeoutError("slow")],
    })
    waits = []
    assert fetch_one("ok", get, sleep=waits.append) == (200, 1, None, "<p>x</p>")
    assert fetch_one("flaky", get, sleep=waits.append) == (200, 3, None, "body")
    assert waits == [4.0, 4.0]
    assert fetch_one("gone", get, sleep=waits.append) == (404, 3, "HTTP 404", None)
    status, attempts, error, html = fetch_one("down", get, sleep=waits.append)
    assert (status, attempts, html) == (None, 3, None) and error.startswith("TimeoutError")
    assert calls["down"] == 3


def test_fetch_pages_keeps_every_request(spark):
    reqs = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id bigint, url string")

    def get(url):
        return (200, f"page {url}") if url == "a" else (500, "")

    rows = {r.id: r for r in fetch_pages(reqs, get, min_wait=0.0, max_wait=0.0).collect()}
    assert (rows[1].status, rows[1].html, rows[1].attempts) == (200, "page a", 1)
    assert rows[2].error == "no url" and rows[2].html is None
    assert (rows[3].status, rows[3].attempts, rows[3].error) == (500, 3, "HTTP 500")
    assert all(isinstance(r.fetched_at, datetime) for r in rows.values())


def test_keyed_edits_create_edit_delete_latest_wins(spark):
    table = spark.createDataFrame([(1, "India", "Asia"), (2, "Chile", None)], "location_id bigint, name string, region string")
    edits = spark.createDataFrame(
        [(1, "India", "South Asia", "edit", 1), (2, "Chile", None, "delete", 1), (3, "Peru", "Americas", "create", 1),
         (3, "Peru", "South America", "edit", 2)],
        "location_id bigint, name string, region string, op string, seq int",
    )
    got = {r.location_id: (r.name, r.region) for r in apply_keyed_edits(table, edits, ["location_id"], "seq").collect()}
    assert got == {1: ("India", "South Asia"), 3: ("Peru", "South America")}


def test_rate_pages_are_fetched_with_ordered_parameters(spark, root, scratch):
    from pricefold.plans.rates import fetch_rate_pages

    seen = []

    def get(url):
        seen.append(url)
        return 200, "<table><tr><th>Date</th><th>Average</th></tr></table>"

    folder = f"{root}/sf0.001"
    pages = fetch_rate_pages(spark, folder, get, "https://rates.example/historic", target=scratch,
                             min_wait=0.0, max_wait=0.0).collect()
    eur = next(p for p in pages if p.to_code == "EUR" and p.period_start.year == 2019 and p.period_start.month == 5)
    assert eur.url == ("https://rates.example/historic?C1=USD&C2=EUR&DD1=01&MM1=05&YYYY1=2019&DD2=31&MM2=08"
                       "&YYYY2=2019&A=1&B=1&I=1&P=-2")
    assert str(eur.period_end) == "2019-08-31" and eur.status == 200
    assert len({p.page_id for p in pages}) == len(pages) == 18 * 7 * 3


def test_rate_load_bootstraps_currencies_and_merges_rates(spark, scratch):
    from pricefold.plans.rates import load_exchange_rates
    from pricefold.sources.tables import SCHEMAS

    # Made-up option and rate pages for the test.
    options = ('<select name="C1"><option value="">pick</option><option value="USD">US dollar</option>'
               '<option value="EUR">Euro</option><option value="PLN">Zloty</option></select>')

    def get(url):
        if url.endswith("/options"):
            return 200, options
        month = int(url.split("MM1=")[1][:2])
        year = url.split("YYYY1=")[1][:4]
        day = {1: "January", 5: "May", 9: "September"}[month]
        return 200, ("<table><tr><th>Date</th><th>Min</th><th>Average</th><th>Max</th></tr>"
                     f"<tr><td>Monday 2 {day} {year}</td><td>0.9</td><td>0.95</td><td>1.0</td></tr></table>")

    folder = f"{scratch}/tables"
    spark.createDataFrame([], SCHEMAS["currencies"]).write.parquet(f"{folder}/currencies.parquet")
    rates = load_exchange_rates(spark, folder, get, "https://rates.example/historic", "https://rates.example/options",
                                target=f"{scratch}/load", min_wait=0.0, max_wait=0.0)
    currencies = {r.code: r for r in spark.read.parquet(f"{scratch}/load/currencies").collect()}
    assert set(currencies) == {"USD", "EUR", "PLN"}
    rows = rates.collect()
    assert {r.action for r in rows} == {"inserted"}
    assert len(rows) == 7 * 3 and {r.to_currency_id for r in rows} == {currencies["EUR"].currency_id}
    assert all(r.average_rate == 0.95 for r in rows)
