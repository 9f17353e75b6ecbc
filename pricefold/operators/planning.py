"""Request planning for the daily price fetch and the historical rate fetch.

The plan is computed for all sources at once: each source's window comes from
left joins to its high-water mark, and the daily spine is an ``explode`` of a
date ``sequence`` per source (no cross join).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.functions.text import key
from pricefold.operators.merge import key_condition
from pricefold.session import new_table_path
from pricefold.sources.store import write_new

# Placeholder in a source's URL template that the request day replaces.
DATE_PLACEHOLDER = "REPLACEDATEHERE"
# Day format substituted into the URL template, e.g. 2025-0328.
URL_DAY_FORMAT = "yyyy-MMdd"
# Default historical rate targets, quoted against USD.
DEFAULT_FX_TARGETS = (
    "EUR", "GBP", "AUD", "CAD", "JPY", "CHF", "CNY", "SEK", "NZD",
    "MXN", "SGD", "HKD", "NOK", "KRW", "TRY", "BRL", "ZAR", "INR",
)
FX_BASE = "USD"
FX_FIRST_YEAR = 2019
# Thirds of a year requested per rate page: (first month, last month).
FX_PERIODS = ((1, 4), (5, 8), (9, 12))


def high_water_marks(standard_prices: DataFrame) -> DataFrame:
    """Latest standardized day and row count per source (partial + final aggregate)."""
    return standard_prices.groupBy("source_id").agg(
        F.max("source_date").alias("latest_date"), F.count(F.lit(1)).alias("rows")
    )


def extraction_windows(price_sources: DataFrame, standard_prices: DataFrame, as_of: date, default_start: date) -> DataFrame:
    """The day range each source's next run fetches: override, else high-water mark, else default start."""
    marks = high_water_marks(standard_prices).select("source_id", "latest_date")
    s = price_sources.select("source_id", "start_date", "end_date").join(marks, "source_id", "left")
    override = F.col("start_date").isNotNull()
    has_mark = F.col("latest_date").isNotNull()
    start = (
        F.when(override, F.to_date("start_date"))
        .when(has_mark, F.col("latest_date"))
        .otherwise(F.lit(default_start))
    )
    end = F.when(override, F.coalesce(F.to_date("end_date"), F.lit(as_of))).otherwise(F.lit(as_of))
    rule = F.when(override, "override").when(has_mark, "high_water").otherwise("default")
    return s.select(
        "source_id", start.alias("window_start"), end.alias("window_end"), rule.alias("rule")
    ).withColumn("empty", F.col("window_start") > F.col("window_end"))


def daily_requests(price_sources: DataFrame, windows: DataFrame) -> DataFrame:
    """One request per source and day of its window, with the day substituted into the URL template."""
    w = windows.where(~F.col("empty")).join(price_sources.select("source_id", "base_url"), "source_id")
    days = w.select(
        "source_id", "base_url", F.explode(F.sequence("window_start", "window_end")).alias("request_date")
    )
    return days.select(
        "source_id",
        "request_date",
        F.replace(F.col("base_url"), F.lit(DATE_PLACEHOLDER), F.date_format("request_date", URL_DAY_FORMAT)).alias("url"),
    )


def page_outcomes(price_pages: DataFrame) -> DataFrame:
    """Landed pages once per page_id with their source key and success flag."""
    p = price_pages.select("page_id", "source", "page_date", "status", "attempts", "html_present")
    ok = F.coalesce((F.col("status") == 200) & F.col("html_present"), F.lit(False))
    return p.dropDuplicates(["page_id"]).withColumns({"source_key": key("source"), "ok": ok})


def with_html_flag(price_pages: DataFrame) -> DataFrame:
    """Replace html by a presence flag, so later shuffles never move page bodies."""
    return price_pages.withColumn("html_present", F.col("html").isNotNull()).drop("html")


def unfetched(requests: DataFrame, price_sources: DataFrame, price_pages: DataFrame) -> DataFrame:
    """Planned requests without a successful page yet, with the count of failed fetches."""
    pages = page_outcomes(with_html_flag(price_pages))
    per_day = pages.groupBy("source_key", "page_date").agg(
        F.max(F.col("ok").cast("int")).alias("_ok"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("failed_attempts"),
    )
    src = price_sources.select("source_id", key("name").alias("source_key"))
    r = requests.join(src, "source_id")
    j = r.join(
        per_day,
        (r["source_key"] == per_day["source_key"]) & (r["request_date"] == per_day["page_date"]),
        "left",
    )
    return j.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "source_id", "request_date", "url", F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts")
    )


def _landed() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_pages(price_pages: DataFrame) -> DataFrame:
    """One successful page per (source key, day, url): latest fetch, then larger page_id.

    Only pages that were fetched or written more than once are shuffled. Their keys are written first,
    so that their true size decides how they are joined.
    """
    pages, keys = price_pages.withColumn("source_key", key("source")), ["source_key", "page_date", "url"]
    path = new_table_path(price_pages.sparkSession, "refetched_pages")
    again = write_new(pages.groupBy(*keys).count().where("count > 1").select(*keys), path)
    same = key_condition(pages, again, keys, null_safe=tuple(keys))
    single = pages.join(again, same, "left_anti").where(_landed()).select(
        "page_id", F.col("source_key").alias("source"), "page_date", "url", "fetched_at", "status", "attempts", "html",
        F.lit(1).cast("bigint").alias("fetches"),
    )
    return single.unionByName(_latest_of_each(pages.join(again, same, "left_semi")))


def _latest_of_each(p: DataFrame) -> DataFrame:
    payload = F.struct("page_id", "fetched_at", "status", "attempts", "html")
    order = F.when(_landed(), F.struct("fetched_at", "page_id"))
    g = p.groupBy("source_key", "page_date", "url").agg(
        F.max_by(payload, order).alias("_w"),
        F.max(_landed().cast("int")).alias("_ok"),
        F.count_distinct("page_id").alias("fetches"),
    )
    return g.where(F.col("_ok") == 1).select(
        F.col("_w.page_id").alias("page_id"),
        F.col("source_key").alias("source"),
        "page_date",
        "url",
        F.col("_w.fetched_at").alias("fetched_at"),
        F.col("_w.status").alias("status"),
        F.col("_w.attempts").alias("attempts"),
        F.col("_w.html").alias("html"),
        "fetches",
    )


def fetch_outcome_counts(price_pages: DataFrame, pages_with_quotes: DataFrame) -> DataFrame:
    """Pages per source key and outcome (failed, no_table, loaded) with days and attempts."""
    pages = page_outcomes(with_html_flag(price_pages))
    quoted = pages_with_quotes.select("page_id").distinct().withColumn("_quoted", F.lit(True))
    j = pages.join(quoted, "page_id", "left")
    outcome = F.when(~F.coalesce(F.col("ok"), F.lit(False)), "failed").when(F.col("_quoted").isNull(), "no_table").otherwise("loaded")
    return j.withColumn("outcome", outcome).groupBy(F.col("source_key").alias("source"), "outcome").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("page_date").alias("page_days"),
        F.max("attempts").alias("max_attempts"),
    )


FX_PARAMS_TYPE = T.MapType(T.StringType(), T.StringType())


def fx_requests(currencies: DataFrame, as_of: date, targets=DEFAULT_FX_TARGETS, base: str = FX_BASE,
                first_year: int = FX_FIRST_YEAR) -> DataFrame:
    """Historical rate requests: target currency x year x third of a year, with the query parameters."""
    cur = currencies.where(F.col("code").isin(list(targets)) & (F.col("code") != base)).select(
        F.col("code").alias("to_code")
    ).distinct()
    periods = F.array(*[F.struct(F.lit(a).alias("from_month"), F.lit(b).alias("to_month")) for a, b in FX_PERIODS])
    g = cur.select("to_code", F.explode(F.sequence(F.lit(first_year), F.lit(as_of.year))).alias("year"))
    g = g.select("to_code", "year", F.inline(periods))
    def pad(c):
        return F.lpad(F.col(c).cast("string"), 2, "0")

    params = F.create_map(
        F.lit("C1"), F.lit(base),
        F.lit("C2"), F.col("to_code"),
        F.lit("DD1"), F.lit("01"),
        F.lit("DD2"), F.lit("31"),
        F.lit("MM1"), pad("from_month"),
        F.lit("MM2"), pad("to_month"),
        F.lit("YYYY1"), F.col("year").cast("string"),
        F.lit("YYYY2"), F.col("year").cast("string"),
        F.lit("A"), F.lit("1"),
        F.lit("B"), F.lit("1"),
        F.lit("I"), F.lit("1"),
        F.lit("P"), F.lit("-2"),
    )
    return g.select(
        F.lit(base).alias("from_code"), "to_code", F.col("year").cast("int").alias("year"),
        F.col("from_month").cast("int").alias("from_month"), F.col("to_month").cast("int").alias("to_month"),
        params.alias("params"),
    )
