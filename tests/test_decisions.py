"""Pinned behaviour where the original loader was wrong or unclear, on small tables built by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricefold.operators import fx as FX
from pricefold.operators import workbook as WB
from pricefold.plans.prices import standard_candidates, standardize
from pricefold.sources.tables import SCHEMAS

TS = datetime(2025, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture()
def small(spark):
    """Two configs of one product (tonne in USD, MWh in EUR) and their raw prices."""
    return SimpleNamespace(
        product_inputs=table(spark, "product_inputs", [
            (10, 1, None, 500, False, 1, 2, 2, Decimal("1.0000"), 7, TS),
            (11, 1, None, 500, False, 2, 13, 13, Decimal("2.0000"), None, TS),
        ]),
        measure_units=table(spark, "measure_units", [(1, "kg", None, TS), (2, "tonne", None, TS), (12, "KWH", None, TS),
                                                     (13, "MWh", None, TS)]),
        currencies=table(spark, "currencies", [(1, "USD", "US dollar", False, TS), (2, "EUR", "Euro", True, TS)]),
        raw_prices=table(spark, "raw_prices", [
            (100, 1, 10, date(2025, 3, 28), Decimal("1923.0000"), "Chemical", TS),
            (101, 1, 11, date(2025, 3, 28), Decimal("50.0000"), "Energy", TS),
            (102, 1, 11, date(2025, 3, 28), Decimal("51.0000"), "Energy", TS),
        ]),
        standard_prices=table(spark, "standard_prices", []),
    )


def test_standardized_rows_keep_price_currency_product_and_base_quantities(spark, small):
    # The price stays in its own currency with its input unit, the product id is the
    # product's (not the config's), price_usd is filled for USD inputs only, and the
    # converted quantities sit beside the scaled figure.
    rows = {r.raw_data_id: r for r in standardize(standard_candidates(spark, small), small.standard_prices, 1).collect()}
    usd = rows[100]
    assert (usd.product_id, usd.price, usd.currency_id, usd.input_unit_id) == (500, Decimal("1923.0000"), 1, 2)
    assert usd.price_usd == Decimal("1923.0000") and usd.unit_id == 1
    assert (usd.base_quantity, usd.si_price_value) == (1000.0, 1923000.0)
    assert math.isclose(usd.price_per_base_unit, 1.923)
    eur = rows[101]
    assert eur.price_usd is None and eur.location_id is None


def test_unit_codes_match_case_insensitively_on_both_sides(spark, small):
    # MWh converts to the kWh base, found as the stored code KWH.
    rows = {r.raw_data_id: r for r in standardize(standard_candidates(spark, small), small.standard_prices, 1).collect()}
    assert rows[101].unit_id == 12 and math.isclose(rows[101].price_per_base_unit, 0.025)


def test_null_location_keys_compare_equal_and_lowest_raw_id_wins(spark, small):
    rows = standardize(standard_candidates(spark, small), small.standard_prices, 1).collect()
    assert sorted(r.raw_data_id for r in rows) == [100, 101]
    stored = standardize(standard_candidates(spark, small), small.standard_prices, 1)
    stored = stored.withColumn("last_update", F.lit(TS).cast("timestamp_ntz"))
    again = standardize(standard_candidates(spark, small), stored.select(*SCHEMAS["standard_prices"].names), 99)
    assert again.count() == 0


def test_workbook_defaults_and_blank_cells(spark):
    # Made-up workbook rows for the test.
    sheet = table(spark, "sheet_rows", [
        ("f.xlsx", 2, "Urea", "India", " Demo ", "INR", "tonne", "1.0", " true "),
        ("f.xlsx", 3, "", "India", "demo", "INR", "tonne", "1", "TRUE"),
        ("f.xlsx", 4, "Gold", "India", "demo", "INR", "tonne", "nan", "1"),
        ("f.xlsx", 5, "Gold", "India", "demo", "INR", "tonne", "1,000", None),
    ])
    rows = {r.row_num: r for r in WB.clean_rows(sheet).collect()}
    assert (rows[2].status, rows[2].source, rows[2].flag) == ("ok", "Demo", True)
    assert rows[3].status == "blank_product" and rows[3].product is None
    assert rows[4].status == rows[5].status == "bad_quantity"
    assert rows[5].flag is False
    ok = WB.clean_rows(sheet).where("status = 'ok'")
    resolved = WB.resolve_rows(
        ok,
        table(spark, "products", [(1, "Urea", TS)]),
        table(spark, "price_sources", [(9, "demo", None, None, None, TS)]),
        table(spark, "locations", [(3, "India", None, TS)]),
        table(spark, "currencies", [(4, "INR", "Rupee", None, TS)]),
        table(spark, "measure_units", [(2, "tonne", None, TS)]),
    )
    (cfg,) = WB.new_configs(resolved, table(spark, "product_inputs", [])).collect()
    assert (cfg.source_id, cfg.expected_unit_id, cfg.input_unit_id, cfg.upload_on_pr) == (9, 2, 2, True)


def test_repeated_rate_key_in_one_batch_takes_the_last_row(spark):
    acc = spark.createDataFrame(
        [(date(2025, 4, 1), 1, 2, 1.0, None, None, TS, 5, 0, 3), (date(2025, 4, 1), 1, 2, 2.0, None, None, TS, 5, 1, 1)],
        "rate_date date, from_currency_id bigint, to_currency_id bigint, average_rate double, min_rate double, "
        "max_rate double, fetched_at timestamp_ntz, page_id bigint, table_idx int, row_idx int",
    )
    (r,) = FX.latest_rates(acc).collect()
    assert r.average_rate == 2.0


def test_one_row_rate_page_loads_and_currencies_come_from_the_table(spark):
    pages = spark.createDataFrame(
        [(1, "USD", "EUR", TS, "<table><tr><th>Date</th><th>Average</th></tr><tr><td>Tuesday 1 April 2025</td>"
                               "<td>0.9</td></tr></table>")],
        "page_id bigint, from_code string, to_code string, fetched_at timestamp_ntz, html string",
    )
    from pricefold.sources.html import page_tables

    (r,) = FX.rate_rows(page_tables(pages)).collect()
    assert r.reject_reason is None and r.average_rate == 0.9
    cur = table(spark, "currencies", [(1, "USD", "US dollar", True, TS), (2, "EUR", "Euro", None, TS)])
    with pytest.raises(ValueError):
        FX.scrape_targets(cur)


def test_rules_keep_bad_numbers_as_text_and_nulls_as_null(spark):
    df = spark.createDataFrame([("1.234",), ("one",), (None,), ("  Urea ",)], "current_quantity string")
    value, original = WB.number_rule("current_quantity")
    got = [(r.v, r.o) for r in df.select(value.alias("v"), original.alias("o")).collect()]
    assert got == [(1.23, None), (None, "one"), (None, None), (None, "  Urea ")]
    s = spark.createDataFrame([(" Urea ",), (None,)], "product string").select(WB.string_rule("product").alias("v"))
    assert [r.v for r in s.collect()] == ["urea", None]
