"""Rate rows, reply validation, merges and id assignment on rows built by the tests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from pricefold.functions.ids import assign_ids
from pricefold.operators import fx as FX
from pricefold.operators import remarks as R
from pricefold.operators.merge import absent_from, first_per_key, upsert
from pricefold.sources.html import page_tables

RATE_PAGE = """<table><tr><th>Date</th><th>%</th><th>Min</th><th>Average</th><th>Max</th><th>First</th><th>Last</th></tr>
<tr><td>Tuesday 1 April 2025</td><td>0.1%</td><td>85.1</td><td>85.5</td><td>85.9</td><td>1</td><td>1</td></tr>
<tr><td>Wednesday 2 April 2025</td><td>0.1%</td></tr>
<tr><td>Thursday 3 April 2025</td><td>0.1%</td><td></td><td>85.7</td><td>86.0</td></tr>
<tr><td>Monday 4 April 2025</td><td>0.1%</td><td>85.0</td><td>-</td><td>86.0</td></tr>
<tr><td>Average</td><td></td><td>85.0</td><td>85.5</td><td>86.0</td></tr>
</table>"""


def test_rate_rows_reasons(spark):
    pages = spark.createDataFrame(
        [(1, "USD", "EUR", datetime(2025, 7, 1), RATE_PAGE)],
        "page_id bigint, from_code string, to_code string, fetched_at timestamp_ntz, html string",
    )
    rows = {r.row_idx: r for r in FX.rate_rows(page_tables(pages)).collect()}
    assert rows[1].reject_reason is None and rows[1].average_rate == 85.5 and rows[1].rate_date == date(2025, 4, 1)
    # A short row: Min and Max absent, Average absent too, so no average.
    assert rows[2].reject_reason == "no_average" and rows[2].min_rate is None
    assert rows[3].reject_reason == "bad_number"
    assert rows[4].reject_reason == "bad_number" and rows[4].rate_date == date(2025, 4, 4)
    assert rows[5].reject_reason == "bad_date"


def test_a_later_table_of_a_rate_page_wins(spark):
    row = "<table><tr><th>Date</th><th>Min</th><th>Average</th></tr><tr><td>Tuesday 1 April 2025</td><td>1</td><td>{}</td></tr></table>"
    # A made-up page with two rate tables that quote the same day.
    pages = spark.createDataFrame(
        [(1, "USD", "EUR", datetime(2025, 7, 1), row.format(2) + row.format(3))],
        "page_id bigint, from_code string, to_code string, fetched_at timestamp_ntz, html string",
    )
    rows = FX.rate_rows(page_tables(pages))
    assert {(r.table_idx, r.row_idx): r.average_rate for r in rows.collect()} == {(0, 1): 2.0, (1, 1): 3.0}
    pairs = spark.createDataFrame([(1, 1, 2, True)], "page_id bigint, from_currency_id bigint, to_currency_id bigint, resolved boolean")
    assert [r.average_rate for r in FX.latest_rates(FX.accepted_rates(rows, pairs)).collect()] == [3.0]


def test_latest_fetch_wins_and_nulls_overwrite(spark):
    acc = spark.createDataFrame(
        [(date(2025, 4, 1), 1, 2, 85.5, 85.0, 86.0, datetime(2025, 7, 1), 10, 0, 1),
         (date(2025, 4, 1), 1, 2, 85.6, None, None, datetime(2025, 7, 6), 11, 0, 1)],
        "rate_date date, from_currency_id bigint, to_currency_id bigint, average_rate double, min_rate double, "
        "max_rate double, fetched_at timestamp_ntz, page_id bigint, table_idx int, row_idx int",
    )
    (r,) = FX.latest_rates(acc).collect()
    assert (r.average_rate, r.min_rate, r.max_rate) == (85.6, None, None)
    stored = FX.latest_rates(acc.where("page_id = 10"))
    batch = FX.latest_rates(acc.where("page_id = 11")).unionByName(
        spark.createDataFrame([(date(2025, 4, 2), 1, 2, 1.0, 1.0, 1.0)], "rate_date date, from_currency_id bigint, "
                              "to_currency_id bigint, average_rate double, min_rate double, max_rate double")
    )
    merged = {r.rate_date: r for r in FX.upsert_rates(stored, batch).collect()}
    assert merged[date(2025, 4, 1)].action == "updated" and merged[date(2025, 4, 1)].min_rate is None
    assert merged[date(2025, 4, 2)].action == "inserted"


def test_daily_rates_carry_forward(spark):
    rates = spark.createDataFrame([(1, 2, date(2025, 6, 27), 1.5), (1, 2, date(2025, 6, 30), 1.7)],
                                  "from_currency_id bigint, to_currency_id bigint, rate_date date, average_rate double")
    got = {r.day: (r.rate, r.rate_date_used, r.carried) for r in FX.daily_rates(rates, date(2025, 6, 30)).collect()}
    assert got[date(2025, 6, 28)] == (1.5, date(2025, 6, 27), True)
    assert got[date(2025, 6, 30)] == (1.7, date(2025, 6, 30), False)
    assert len(got) == 4


def test_reply_validation_and_default_fallback(spark):
    # Made-up model replies for the test.
    good = ('{"default": {"weight": "ton", "price": "RMB"}, "commodities": {"Gold": {"weight": "g", "price": "RMB"}, '
            '"Urea": {"weight": "", "price": ""}}, "note": 1}')
    rows = [(1, good), (2, None), (3, "{broken"), (4, '{"commodities": {}}'), (5, '{"default": {"weight": "t", "price": "X"}}'),
            (6, '{"default": {"weight": 5, "price": "X"}, "commodities": {}}'), (7, "```json\n" + good + "\n```"),
            (8, '{"default": {"weight": "t", "price": "X"}, "commodities": {"A": {"weight": "kg"}}}'),
            (9, good + " trailing"), (10, good + good), (11, "[" + good + "]"), (12, good + "\n")]
    df = spark.createDataFrame(rows, "remark_id bigint, reply string")
    v = {r.remark_id: r for r in R.validate_replies(df).collect()}
    assert v[1].valid and v[1].error is None
    assert [v[i].error for i in range(2, 13)] == ["null_reply", "bad_json", "no_default", "no_commodities", "bad_type",
                                                  "bad_json", "bad_type", "bad_json", "bad_json", "bad_json", None]
    units = {(r.remark_id, r.commodity): (r.weight, r.price) for r in R.commodity_units(R.validate_replies(df)).collect()}
    assert units == {(1, "Gold"): ("g", "RMB"), (1, "Urea"): ("ton", "RMB"),
                     (12, "Gold"): ("g", "RMB"), (12, "Urea"): ("ton", "RMB")}


def test_prompt_rendering(spark):
    df = spark.createDataFrame([(1, "  Prices in RMB/ton.  "), (2, "  Prices in RMB/ton.  ")], "remark_id bigint, remarks string")
    (p,) = R.distinct_prompts(df).collect()
    assert p.remarks == 2 and p.prompt.endswith("Note: Prices in RMB/ton.")
    assert '"additionalProperties"' in p.prompt and "{{schema}}" not in p.prompt


def test_insert_if_absent_is_idempotent_and_first_wins(spark):
    stored = spark.createDataFrame([(1, None, 10.0)], "k bigint, loc bigint, v double")
    batch = spark.createDataFrame([(1, None, 11.0, 1), (2, None, 20.0, 2), (2, None, 21.0, 1), (2, 5, 22.0, 3)],
                                  "k bigint, loc bigint, v double, o int")
    first = first_per_key(batch, ["k", "loc"], ["o"])
    new = absent_from(first, stored, ["k", "loc"], null_safe=("loc",))
    got = {tuple(r) for r in new.select("k", "loc", "v").collect()}
    assert got == {(2, None, 21.0), (2, 5, 22.0)}
    merged = stored.unionByName(new.select("k", "loc", "v"))
    again = absent_from(first, merged, ["k", "loc"], null_safe=("loc",))
    assert again.count() == 0


def test_upsert_actions(spark):
    stored = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k bigint, v double")
    batch = spark.createDataFrame([(2, None), (3, 3.0)], "k bigint, v double")
    got = {r.k: (r.v, r.action) for r in upsert(stored, batch, ["k"], ["v"]).collect()}
    assert got == {1: (1.0, "kept"), 2: (None, "updated"), 3: (3.0, "inserted")}


def test_ids_are_dense_unique_and_independent_of_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    a = {r.k: r.rid for r in assign_ids(df, "rid", ["k"], 501, buckets=7).collect()}
    b = {r.k: r.rid for r in assign_ids(df.repartition(13), "rid", ["k"], 501, buckets=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(501, 1501))


def test_chat_completion_model_sends_json_mode_at_temperature_zero(monkeypatch):
    import io
    import json as _json
    import urllib.request

    sent = {}

    class Reply(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *a):
            return False

    def fake_urlopen(req, timeout):
        sent["body"] = _json.loads(req.data)
        sent["url"] = req.full_url
        # Made-up model reply for the test.
        return Reply(_json.dumps({"choices": [{"message": {"content": '{"default": {}}'}}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = R.chat_completion_model("https://model.example/v1/chat/completions", "units-model")
    assert model("PROMPT") == '{"default": {}}'
    assert sent["body"]["temperature"] == 0 and sent["body"]["response_format"] == {"type": "json_object"}
    assert sent["body"]["messages"] == [{"role": "system", "content": "PROMPT"}]


def test_repeated_reply_keys_count_once(spark):
    reply = '{"default": {"weight": "t", "price": "USD"}, "commodities": {"Tin": {"weight": "kg", "price": ""}, "Tin": {"weight": "g", "price": ""}}}'
    rows = R.validate_replies(spark.createDataFrame([(1, reply)], "remark_id bigint, reply string"))
    assert rows.first().valid
    assert [tuple(r) for r in R.commodity_units(rows).collect()] == [(1, "Tin", "g", "USD")]


def test_rate_pages_are_told_apart_while_fetching(spark, root):
    from pricefold.plans.rates import fx_rate_rows
    from pricefold.sources.tables import Tables

    folder = f"{root}/sf0.1"
    with_rows = {r.page_id for r in fx_rate_rows(spark, folder).select("page_id").distinct().collect()}
    pages = Tables(spark, folder).fx_pages.select("page_id", "html").collect()
    assert {p.page_id for p in pages if FX.page_has_rates(p.html)} == with_rows
    assert not FX.page_has_rates("<p>no table</p>")


def test_rate_load_counts_add_up(spark, root, scratch):
    from pricefold.plans.rates import fx_pages_to_rates, fx_rate_rows

    folder = f"{root}/sf0.1"
    written = fx_pages_to_rates(spark, folder, target=scratch).count()
    counts = {r.outcome: r.rows for r in spark.read.parquet(f"{scratch}/outcome_counts").collect()}
    assert counts["inserted"] == written and counts["updated"] > 0
    assert sum(counts.values()) == fx_rate_rows(spark, folder).count()
