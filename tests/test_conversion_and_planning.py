"""Unit conversion, extraction windows and request planning on rows built by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from pricefold.functions.units import unit_catalog
from pricefold.operators import conversion as C
from pricefold.operators import planning as PL


def test_unit_conversion_examples(spark):
    rows = [(1, 1923.0, "tonne", 1.0), (2, 100.0, "lb", 2.0), (3, 12.0, "Dozen", 1.0), (4, 50.0, "MWh", 1.0),
            (5, 10.0, "bushel", 1.0), (6, 5.0, None, 1.0), (7, 5.0, "tonne", 0.0), (8, 7.0, " KG ", 1.0), (9, 5.0, "lb", None)]
    df = spark.createDataFrame(rows, "raw_id int, price_value double, expected_unit_code string, input_quantity double")
    got = {r.raw_id: r for r in C.convert_units(df, unit_catalog(spark)).collect()}
    assert (got[1].final_unit_code, got[1].base_quantity, got[1].si_price_value) == ("kg", 1000.0, 1923000.0)
    assert math.isclose(got[1].price_per_base_unit, 1.923)
    assert got[2].final_unit_code == "kg" and math.isclose(got[2].si_price_value, 90.7185, rel_tol=1e-5)
    assert math.isclose(got[2].price_per_base_unit, 110.231, rel_tol=1e-5)
    assert (got[3].final_unit_code, got[3].price_per_base_unit) == ("Dozen", 12.0)
    assert got[4].final_unit_code == "kWh" and math.isclose(got[4].si_price_value, 50000.0)
    assert math.isclose(got[4].price_per_base_unit, 0.05)
    for i in (5, 6):
        assert (got[i].final_unit_code, got[i].base_quantity, got[i].price_per_base_unit) == (None, None, None)
    assert tuple(got[7][4:]) == ("kg", 0.0, 0.0, None)
    assert tuple(got[9][4:]) == ("kg", None, None, None)
    assert got[8].final_unit_code == "kg"


def test_published_factors_are_available_for_parity(spark):
    published = {r.unit: r.factor for r in unit_catalog(spark, corrected=False).collect()}
    corrected = {r.unit: r.factor for r in unit_catalog(spark).collect()}
    assert published["yr"] == 12.0 and math.isclose(corrected["yr"], 1 / 12)
    assert published["MMBtu"] == 3412.14 and corrected["MMBtu"] == 0.00341214


def test_conversion_input_check_fails_on_a_missing_column(spark):
    df = spark.createDataFrame([(1, 2.0)], "raw_id int, price_value double")
    with pytest.raises(ValueError):
        C.check_conversion_input(df)


def sources(spark, rows):
    return spark.createDataFrame(rows, "source_id bigint, name string, base_url string, start_date timestamp_ntz, "
                                       "end_date timestamp_ntz, last_update timestamp_ntz")


def ts(m, d):
    return datetime(2025, m, d)


def test_extraction_windows(spark):
    src = sources(spark, [
        (1, "a", "u-REPLACEDATEHERE", ts(3, 1), ts(3, 5), ts(1, 1)),
        (2, "b", None, ts(3, 1), None, ts(1, 1)),
        (3, "c", "u", None, ts(3, 5), ts(1, 1)),
        (4, "d", "u", None, None, ts(1, 1)),
        (5, "e", "u", ts(3, 5), ts(3, 1), ts(1, 1)),
    ])
    std = spark.createDataFrame([(1, date(2025, 4, 1)), (3, date(2025, 4, 1)), (5, date(2025, 4, 1))],
                                "source_id bigint, source_date date")
    w = {r.source_id: r for r in PL.extraction_windows(src, std, date(2025, 4, 10), date(2025, 1, 1)).collect()}
    assert (w[1].window_start, w[1].window_end, w[1].rule) == (date(2025, 3, 1), date(2025, 3, 5), "override")
    assert (w[2].window_start, w[2].window_end) == (date(2025, 3, 1), date(2025, 4, 10))
    assert (w[3].window_start, w[3].window_end, w[3].rule) == (date(2025, 4, 1), date(2025, 4, 10), "high_water")
    assert (w[4].window_start, w[4].window_end, w[4].rule) == (date(2025, 1, 1), date(2025, 4, 10), "default")
    assert w[5].empty and not w[1].empty
    reqs = PL.daily_requests(src, PL.extraction_windows(src, std, date(2025, 4, 10), date(2025, 1, 1)))
    by_source = {}
    for r in reqs.collect():
        by_source.setdefault(r.source_id, []).append(r)
    assert 5 not in by_source
    assert [r.url for r in sorted(by_source[1], key=lambda r: r.request_date)][:2] == ["u-2025-0301", "u-2025-0302"]
    assert len(by_source[1]) == 5 and all(r.url is None for r in by_source[2])


def test_fx_requests_grid(spark):
    cur = spark.createDataFrame([(1, "USD"), (2, "EUR"), (3, "PLN")], "currency_id bigint, code string")
    reqs = PL.fx_requests(cur, date(2025, 7, 1)).collect()
    assert {r.to_code for r in reqs} == {"EUR"}
    assert len(reqs) == 7 * 3
    r = next(r for r in reqs if r.year == 2019 and r.from_month == 5)
    assert r.params == {"C1": "USD", "C2": "EUR", "DD1": "01", "DD2": "31", "MM1": "05", "MM2": "08",
                        "YYYY1": "2019", "YYYY2": "2019", "A": "1", "B": "1", "I": "1", "P": "-2"}
