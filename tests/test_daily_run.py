"""The scheduled daily run over a made-up transport: fetch, land, load; repeating it adds nothing."""

from __future__ import annotations

import re

import brute
from pyspark.sql import functions as F

from pricefold.streaming.daily import daily_run


def test_daily_run_loads_fetched_days_once(spark, root, scratch):
    folder = f"{root}/sf0.01"
    products = {p["product_id"]: p["name"] for p in brute.read(folder, "products")}
    names = sorted({products[c["product_id"]] for c in brute.read(folder, "product_inputs")})

    def get(url):
        # Made-up quote page for the URL's day, listing every configured commodity.
        day = re.search(r"quotes-(\d{4})-(\d{2})(\d{2})", url)
        header = f"{day.group(2)}-{day.group(3)}"
        rows = "".join(f"<tr><td>{n}</td><td>Sector</td><td>{i + 1}.50</td></tr>" for i, n in enumerate(names))
        return 200, f"<table><tr><th>Commodity</th><th>Sectors</th><th>{header}</th></tr>{rows}</table>"

    landing, state = f"{scratch}/landing", f"{scratch}/state"
    first = daily_run(spark, folder, get, landing, state, min_wait=0.0, max_wait=0.0)
    n = first.count()
    assert n > 0
    raw = spark.read.parquet(f"{state}/raw_appended")
    stored = {(r["source_id"], r["product_config_id"], r["price_date"]) for r in brute.read(folder, "raw_prices")}
    appended = {(r.source_id, r.product_config_id, r.price_date) for r in raw.collect()}
    assert appended and not appended & stored

    # A second run starts from the last loaded day of each source, and appends nothing twice.
    latest = {r.source_id: r.day for r in first.groupBy("source_id").agg(F.max("source_date").alias("day")).collect()}
    pages = spark.read.parquet(landing).select("page_id").collect()
    second = daily_run(spark, folder, get, landing, state, min_wait=0.0, max_wait=0.0)
    names = {s["name"]: s["source_id"] for s in brute.read(folder, "price_sources")}
    refetched = [r for r in spark.read.parquet(landing).collect() if r.page_id not in {p.page_id for p in pages}]
    assert refetched and all(r.page_date >= latest[names[r.source]] for r in refetched)
    keys = [tuple(r) for r in second.select("source_id", "product_id", "location_id", "source_date").collect()]
    assert len(keys) == len(set(keys)) >= n
