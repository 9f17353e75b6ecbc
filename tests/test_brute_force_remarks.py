"""Reply validation and per-commodity units against Python's json module, over whole remark tables."""

from __future__ import annotations

import json

import pytest

import brute
from pricefold.plans import remarks


def reply_error(reply):
    if reply is None:
        return "null_reply"
    try:
        v = json.loads(reply)
    except ValueError:
        return "bad_json"
    if not isinstance(v, dict):
        return "bad_json"
    if "default" not in v:
        return "no_default"
    if "commodities" not in v:
        return "no_commodities"

    def pair(x):
        return isinstance(x, dict) and isinstance(x.get("weight"), str) and isinstance(x.get("price"), str)

    if not pair(v["default"]) or not isinstance(v["commodities"], dict) or not all(map(pair, v["commodities"].values())):
        return "bad_type"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_validation_and_units_match(spark, root, scale):
    folder = f"{root}/{scale}"
    rows = brute.read(folder, "remarks")
    want = {r["remark_id"]: reply_error(r["reply"]) for r in rows}
    got = {r.remark_id: r.error for r in remarks.reply_validation(spark, folder).collect()}
    assert got == want
    units = {}
    for r in rows:
        if want[r["remark_id"]] is None:
            v = json.loads(r["reply"])
            for name, u in v["commodities"].items():
                units[(r["remark_id"], name)] = (u["weight"] or v["default"]["weight"], u["price"] or v["default"]["price"])
    got_units = {(r.remark_id, r.commodity): (r.weight, r.price) for r in remarks.commodity_units(spark, folder).collect()}
    assert got_units == units
