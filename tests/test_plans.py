"""Physical-plan checks: Python only where pages are parsed, filters at the scan, no single-task steps."""

from __future__ import annotations

import re

from pricefold.plans import catalog, prices


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


def test_flagship_plan(spark, root):
    text = plan_text(spark, prices.commodity_base_unit_prices(spark, f"{root}/sf0.01"))
    # The page parse is the only Python step; no row-at-a-time Python UDF anywhere.
    assert len(re.findall(r"\) MapInArrow", text)) == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Landed-page conditions are pushed into the Parquet scan, and only needed columns are read.
    assert "EqualTo(status,200)" in text and "IsNotNull(html)" in text
    assert "ReadSchema: struct<page_id:bigint,source:string,page_date:date,fetched_at:timestamp_ntz,status:int,html:string>" in text
    # Nothing funnels all rows into one task.
    assert "SinglePartition" not in text
    assert "BroadcastHashJoin" in text


def test_quote_statuses_use_one_keyed_window(spark, root):
    text = plan_text(spark, prices.quote_match_status(spark, f"{root}/sf0.01"))
    assert len(re.findall(r"\) MapInArrow", text)) == 1
    assert "SinglePartition" not in text
    windows = re.findall(r"\(\d+\) Window\b", text)
    assert len(windows) == 1


def test_listing_joins_dimensions_by_broadcast(spark, root):
    text = plan_text(spark, catalog.raw_listing(spark, f"{root}/sf0.01"))
    assert "MapInArrow" not in text
    assert len(re.findall(r"\) BroadcastHashJoin", text)) == 4
    assert "SortMergeJoin" not in text


def broadcast_parts(text: str) -> str:
    """All lines of a plan tree that lie below a broadcast."""
    out, limit = [], None
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if limit is not None and depth > limit:
            out.append(line)
            continue
        limit = depth if "BroadcastExchange" in line else None
    return "\n".join(out)


def test_quotes_are_never_broadcast(spark, root):
    for job in (prices.commodity_base_unit_prices, prices.quote_match_status):
        text = job(spark, f"{root}/sf0.1")._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in text and "BroadcastExchange" in text
        assert "MapInArrow" not in broadcast_parts(text)


def test_cells_of_parsed_pages_are_not_shuffled(spark, root):
    jobs = (prices.html_table_cells, prices.quote_table_rows, prices.header_day_columns, prices.target_day_quotes, prices.quote_price_parse,
            prices.page_tables_wide, prices.quote_change_check)
    for job in jobs:
        text = job(spark, f"{root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in text and "Exchange" not in text.split("MapInArrow")[0], job.__name__
