"""Price analysis, name suggestions and feed alarms against plain Python versions over whole tables."""

from __future__ import annotations

import math
import os
import time
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import correlation, mean, median

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from pricefold.plans import price_analysis
from pricefold.streaming.alarms import silent_feed_alarms, watch_feeds
from test_price_changes import replay

SCALES = ["sf0.01", "odd"]


def histories(rows):
    """Prices of each configuration in order of day and id."""
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["price_date"], r["raw_id"])):
        out[r["product_config_id"]].append(r)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_price_move_summary(spark, root, scale):
    folder = f"{root}/{scale}"
    product = {c["input_id"]: c["product_id"] for c in brute.read(folder, "product_inputs")}
    groups = defaultdict(list)
    for config, rows in histories(brute.read(folder, "raw_prices")).items():
        for a, b in zip(rows, rows[1:]):
            if a["price_value"] and config in product:
                whole = (b["source_id"], product[config], b["price_date"].replace(day=1))
                for mask in range(8):
                    groups[tuple(x if mask >> i & 1 else None for i, x in enumerate(whole))].append(100 * (float(b["price_value"]) / float(a["price_value"]) - 1))
    got = price_analysis.price_move_summary(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        moves = groups[r.source_id, r.product_id, r.month]
        assert r.moves == len(moves) and math.isclose(r.mean_pct, mean(moves), rel_tol=1e-9, abs_tol=1e-9)
        for q, value in ((0.05, r.low_pct), (0.5, r.median_pct), (0.95, r.high_pct)):
            assert sum(m < value - 1e-9 for m in moves) <= (q + 0.01) * len(moves) and sum(m <= value + 1e-9 for m in moves) >= (q - 0.01) * len(moves)


@pytest.mark.parametrize("scale", SCALES)
def test_source_price_index(spark, root, scale):
    folder = f"{root}/{scale}"
    prices = defaultdict(lambda: defaultdict(list))
    for r in brute.read(folder, "raw_prices"):
        if r["price_value"] > 0:
            prices[r["source_id"], r["price_date"].replace(day=1)][r["product_config_id"]].append(float(r["price_value"]))
    want, before = {}, {}
    for source, month in sorted(prices):
        own = {c: mean(v) for c, v in prices[source, month].items()}
        last, index = before.get(source, ({}, 100))
        common = own.keys() & last.keys()
        link = math.exp(mean(math.log(own[c] / last[c]) for c in common)) if common else None
        index = index * link if common else 100
        want[source, month], before[source] = (len(common), link, index), (own, index)
    got = {(r.source_id, r.month): (r.matched, r.link, r.index_value) for r in price_analysis.source_price_index(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert [x or 0 for x in got[k]] == pytest.approx([x or 0 for x in values], rel=1e-9)


@pytest.mark.parametrize("scale, least", [("sf0.1", 30), ("sf0.1", 5)])
def test_source_lead_days(spark, root, scale, least, monkeypatch):
    monkeypatch.setattr(price_analysis, "LEAST_DAYS", least)
    folder = f"{root}/{scale}"
    place = {c["input_id"]: (c["product_id"], c["source_id"]) for c in brute.read(folder, "product_inputs")}
    moves = defaultdict(list)
    for config, rows in histories(brute.read(folder, "raw_prices")).items():
        daily = {r["price_date"]: float(r["price_value"]) for r in sorted(rows, key=lambda r: -r["raw_id"])}
        for day, price in daily.items():
            if config in place and daily.get(day - timedelta(7)):
                moves[place[config], day].append(price / daily[day - timedelta(7)] - 1)
    own = defaultdict(lambda: defaultdict(dict))
    for ((product, source), day), values in moves.items():
        own[product][source][day] = mean(values)
    want = {}
    for product, sources in own.items():
        for source, series in sources.items():
            others = defaultdict(list)
            for other, values in sources.items():
                if other != source:
                    for day, value in values.items():
                        others[day].append(value)
            best = []
            for lag in range(-10, 11):
                pairs = [(value, mean(others[day + timedelta(lag)])) for day, value in series.items() if day + timedelta(lag) in others]
                if len(pairs) >= least and all(max(x) - min(x) > 1e-12 for x in zip(*pairs)):
                    best.append((round(correlation(*zip(*pairs)), 9), -abs(lag), lag, len(pairs)))
            if best:
                want[product, source] = max(best)
    got = {(r.product_id, r.source_id): r for r in price_analysis.source_lead_days(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for k, (value, _, lag, days) in want.items():
        assert got[k].correlation == pytest.approx(value, abs=1e-8) and (got[k].lead_days, got[k].days) == (lag, days)


@pytest.mark.parametrize("scale", SCALES)
def test_raw_price_audit(spark, root, scale):
    folder = f"{root}/{scale}"
    want = {}
    for rows in histories(replay(folder)[0].values()).values():
        runs = []
        for r in rows:
            if runs and runs[-1][-1]["price"] == r.get("price", r["price_value"]):
                runs[-1].append({"price": r["price_value"], **r})
            else:
                runs.append([{"price": r["price_value"], **r}])
        for run in runs:
            for r in run:
                near = [x["price_value"] for x in rows if 1 <= (r["price_date"] - x["price_date"]).days <= 30]
                middle = median(near) if near else None
                spread = median(abs(x - middle) for x in near) if near else None
                away = abs(r["price_value"] - middle) if near else None
                outlier = len(near) >= 5 and away > 10 * spread and away > Decimal("0.1") * abs(middle)
                want[r["raw_id"]] = (len(near), middle and float(middle), spread and float(spread), outlier,
                                     run[0]["price_date"], run[-1]["price_date"], len(run), len(run) >= 5)
    got = {r.raw_id: tuple(r)[1:] for r in price_analysis.raw_price_audit(spark, folder).collect()}
    assert got.keys() == want.keys()
    wrong = {k: (got[k], v) for k, v in want.items() if got[k][3:] != v[3:] or got[k][:3] != pytest.approx(v[:3])}
    assert not wrong, list(wrong.items())[:3]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_alarms(pages):
    good, end = defaultdict(set), max(p["fetched_at"] for p in pages)
    for p in pages:
        if p["status"] == 200 and p["html"] is not None:
            good[brute.key(p["source"])].add(p["fetched_at"])
    out = set()
    for source, times in good.items():
        times = [*sorted(times), end]
        out |= {(source, a, a + timedelta(4)) for a, b in zip(times, times[1:]) if b - a > timedelta(4)}
    return out


def test_silent_feed_alarms(spark, root, scratch):
    for scale in SCALES:
        folder = f"{root}/{scale}"
        got = list(map(tuple, silent_feed_alarms(spark, folder, f"{scratch}/{scale}").collect()))
        assert len(got) == len(set(got)) and set(got) == plain_alarms(brute.read(folder, "price_pages"))


def test_alarms_survive_restarts_and_small_batches(spark, root, scratch):
    # Made-up pages: "a" falls silent twice, "b" once and for good, "c" never delivers.
    day = lambda n: datetime(2025, 1, 1) + timedelta(n)
    batches = [[("a", 0, 200), ("b", 0, 200), ("c", 1, 500)], [(" A ", 4, 200), ("c", 4, 500)], [("c", 9, 500)], [("a", 12, 200), ("a", 12, 200)], [("c", 17, 500)]]
    schema = pq.read_schema(f"{root}/sf0.001/price_pages.parquet")
    os.makedirs(f"{scratch}/landing")
    every = []
    for n, batch in enumerate(batches):
        rows = [{"page_id": n, "source": s, "page_date": date(2025, 1, 1), "url": "u", "fetched_at": day(d), "status": status, "attempts": 1,
                 "error": None, "html": "<p>" if status == 200 else None} for s, d, status in batch]
        every += rows
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{scratch}/landing/{n}.parquet")
        if n in (1, 2, 4):  # the stream is stopped in between and started again
            got = list(map(tuple, watch_feeds(spark, f"{scratch}/landing", f"{scratch}/state", max_files_per_trigger=1).collect()))
            assert len(got) == len(set(got)) and set(got) == plain_alarms(every)
        time.sleep(1.1)
    assert len(got) == 3
