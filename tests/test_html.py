"""HTML table and select parsing: documented examples and malformed markup."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricefold.sources import html as H
from pricefold.sources.html import page_tables, parse_select_options, parse_tables
from pricefold.sources.tables import SCHEMAS

# A made-up page: a quote table and a rate table of another width.
QUOTES_AND_RATES = """
<p>Closing quotes</p><table><tr><th>Commodity<th>Sectors<th>03-14<th>Change</tr>
<tr><td>Soda ash<td>Chemical<td>1,204.50<td>-0.4%</tr></table>
<table><tr><th>Date</th><th>Average</th></tr><tr><td>Friday 14 March 2025</td><td>0.91</td></tr></table>
"""


def test_two_tables_in_document_order():
    assert parse_tables(QUOTES_AND_RATES) == [
        [["Commodity", "Sectors", "03-14", "Change"], ["Soda ash", "Chemical", "1,204.50", "-0.4%"]],
        [["Date", "Average"], ["Friday 14 March 2025", "0.91"]],
    ]


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ('<td class="a"">100</td><td class="b">200</td>', ["100", "200"]),
        ("<td data-n=O'Brien>100</td><td data-n=O'Neil>200</td>", ["100", "200"]),
        ("<td data-u=http://x/a/>1,923</td><td>5</td>", ["1,923", "5"]),
        ("<td/>100<td>200", ["100", "200"]),
        ("<td>a<5</td><td>1 < 2 &lt; 3</td>", ["a<5", "1 < 2 < 3"]),
        ("<td>a<script/>b</td><td>c</td>", ["a b", "c"]),
        ("<td title='x>y'>q &amp; r</td><td><br/>x</td>", ["q & r", "x"]),
        ("<td>open", ["open"]),
    ],
)
def test_sloppy_markup_loses_no_cell(cells, expected):
    assert parse_tables(f"<!--><!---><table><tr>{cells}") == [[expected]]


def test_omitted_end_tags_close_like_a_browser():
    html = "<table><tr><td>a<td>b<tr><td>c</table>"
    assert parse_tables(html) == [[["a", "b"], ["c"]]]


def test_cells_outside_a_row_open_one_and_th_in_td_rows():
    html = "<table><td>x</td><td>y</td></table>"
    assert parse_tables(html) == [[["x", "y"]]]


def test_text_nodes_are_stripped_and_joined_by_one_space():
    html = "<table><tr><td> <b>1</b> 923 </td><td>Jet&nbsp;fuel</td><td>&nbsp;Gold&nbsp;</td></tr></table>"
    assert parse_tables(html) == [[["1 923", "Jet fuel", "Gold"]]]


def test_nested_tables_count_for_the_outer_table_and_row():
    html = "<table><tr><td>o<table><tr><td>i1</td><td>i2</td></tr></table></td><td>z</td></tr></table>"
    outer, inner = parse_tables(html)
    assert inner == [["i1", "i2"]]
    assert outer == [["o i1 i2", "i1", "i2", "z"], ["i1", "i2"]]


def test_empty_rows_comments_and_scripts():
    html = "<table><tr></tr><tr><td>a<!-- note -->b</td><td><script>x=1</script>c</td></tr></table>"
    assert parse_tables(html) == [[[], ["a b", "c"]]]


def test_pages_without_tables_give_nothing():
    assert parse_tables("<html><body><p>closed</p></body></html>") == []
    assert parse_tables(None) == []


def test_first_select_named_c1_only():
    html = (
        '<select name="C0"><option value="X">ignored</option></select>'
        '<select name="C1"><option value="">choose</option><option value="EUR"> EUR - Euro </option>'
        '<option value="GBP">GBP<option value="EUR">EUR again</select>'
        '<select name="C1"><option value="JPY">second select</option></select>'
    )
    assert parse_select_options(html, "C1") == [("", "choose"), ("EUR", "EUR - Euro"), ("GBP", "GBP"), ("EUR", "EUR again")]


def test_every_cell_of_every_table_is_a_row(spark, scratch):
    from pricefold.plans.prices import html_table_cells

    pages = spark.createDataFrame([(1, QUOTES_AND_RATES), (2, None), (3, "<p>closed</p>")], "page_id long, html string")
    columns = [F.col(f.name) if f.name in pages.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["price_pages"]]
    pages.select(columns).withColumn("status", F.lit(200)).write.parquet(f"{scratch}/price_pages.parquet")
    pages.limit(0).select([F.col(f.name) if f.name in pages.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["fx_pages"]]).write.parquet(f"{scratch}/fx_pages.parquet")
    rows = html_table_cells(spark, scratch).collect()
    assert len(rows) == 4 and {len(r.cells) for r in rows} == {2, 4}


def test_a_task_hands_on_tables_while_it_reads_a_large_batch(spark, monkeypatch):
    # Made-up pages of 10 KB each, all in one batch.
    pages = spark.createDataFrame([], "page_id long, html string")
    monkeypatch.setattr(type(pages), "mapInArrow", lambda self, task, schema: task)
    html = QUOTES_AND_RATES + "<!-- filler -->" * 700
    parts = list(page_tables(pages)(iter([pa.record_batch({"page_id": list(range(500)), "html": [html] * 500})])))
    assert [x for part in parts for x in part.column("page_id").to_pylist()] == [i for i in range(500) for _ in range(2)]
    assert max(part.num_rows for part in parts) < 200


def read_by_parser(html):
    walker = H._Walker()
    walker.feed(html)
    walker.finish()
    return [[[" ".join(cell) for cell in row] for row in table] for table in walker.tables]


def test_plain_markup_needs_no_parser(monkeypatch):
    page = '<html><title>a &amp; b</title><table class="q"><tr><th>Commodity</th><!-- day --><td>1 &lt; 2</td></tr></table></html>'
    expected = read_by_parser(page)
    monkeypatch.setattr(H._Walker, "feed", lambda *_: pytest.fail("plain markup went through the parser"))
    assert parse_tables(page) == expected == [[["Commodity", "1 < 2"]]]


def test_split_markup_reads_as_the_parser_does():
    """Random markup made up for the test, much of it broken."""
    parts = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", '<TH class="a">', "</th >", "<tbody>", "x &amp; y", " ", "a&lt;b", "&am",
             "<!-- n -->", "<!-- <td>z</td> -->", "<!-- a--b -->", "<script>", "</script>", "<title>", "</title>", "<br/>", "<td a=1>", "<", "-->",
             "<textarea>", "</textarea>", '<td title="x>y">', '</td a="b">', "<!DOCTYPE html>"]
    chance = random.Random(7)
    for n in range(3000):
        page = "<table><tr><td>" + "".join(chance.choices(parts[: 16 if n % 2 else None], k=8))
        assert parse_tables(page) == read_by_parser(page), page
