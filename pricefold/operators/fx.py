"""Exchange-rate operators: currency options, rate-row validation, pair resolution, merges, daily rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.functions.ids import assign_ids
from pricefold.functions.text import parse_number, split_words
from pricefold.operators import quotes as Q
from pricefold.operators.merge import first_per_key, upsert
from pricefold.sources.html import parse_tables

# Headers of a historical rate table.
RATE_HEADERS = ("Date", "%", "Min", "Average", "Max", "First", "Last")
RATE_KEY = ["rate_date", "from_currency_id", "to_currency_id"]
RATE_VALUES = ["average_rate", "min_rate", "max_rate"]
# Later fetches win: fetch time, then page id, then position on the page.
RATE_ORDER = ["fetched_at", "page_id", "table_idx", "row_idx"]


def currency_options(options: DataFrame) -> DataFrame:
    """One (code, name) per option code: the first in order of page_id, then option position."""
    o = options.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return first_per_key(
        o.select(F.col("value").alias("code"), "page_id", "pos", F.col("text").alias("name")), ["code"], ["page_id", "pos"]
    ).select("code", "name")


def _number(cell):
    """(value, failed): a cell read as a double; absent cells are null and not failures."""
    parsed = parse_number(cell)
    return parsed, cell.isNotNull() & parsed.isNull()


def rate_rows(tables: DataFrame, keep=("page_id", "from_code", "to_code", "fetched_at")) -> DataFrame:
    """Every data row of every rate table, typed, with the first failing check as ``reject_reason``."""
    qt = Q.quote_tables(tables, required=RATE_HEADERS, consider_empty_rows=True, date_col=None)
    idx = {h: Q.header_index(h).alias(f"_i_{h}") for h in ("date", "min", "average", "max")}
    r = qt.select(*keep, "table_idx", *idx.values(), F.explode("kept").alias("r"))
    cells = F.col("r.cells")
    date_text = F.get(cells, F.col("_i_date"))
    words = split_words(date_text)
    rest = F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), " ")
    rate_date = F.try_to_date(rest, "d MMMM yyyy")
    mn, mn_bad = _number(F.get(cells, F.col("_i_min")))
    av, av_bad = _number(F.get(cells, F.col("_i_average")))
    mx, mx_bad = _number(F.get(cells, F.col("_i_max")))
    reason = (
        F.when(rate_date.isNull(), "bad_date")
        .when(mn_bad | av_bad | mx_bad, "bad_number")
        .when(av.isNull() | F.isnan(av), "no_average")
    )
    return r.select(
        *keep,
        "table_idx",
        F.col("r.row_idx").alias("row_idx"),
        rate_date.alias("rate_date"),
        mn.alias("min_rate"),
        av.alias("average_rate"),
        mx.alias("max_rate"),
        reason.alias("reject_reason"),
    )


def page_has_rates(html: str) -> bool:
    """Whether :func:`rate_rows` finds a row in the page, rejected rows included; for use while fetching."""
    wanted = {h.lower() for h in RATE_HEADERS}
    for rows in parse_tables(html):
        header = next((i for i, row in enumerate(rows) if any(cell.lower() in wanted for cell in row)), None)
        if header is not None and any(0 < len(row) <= len(rows[header]) for row in rows[header + 1:]):
            return True
    return False


def resolve_pairs(pages: DataFrame, currencies: DataFrame) -> DataFrame:
    """Currency ids of each page's codes by exact match; ``resolved`` when both exist."""
    ids = currencies.groupBy("code").agg(F.min("currency_id").alias("_id"))
    f = ids.select(F.col("code").alias("from_code"), F.col("_id").alias("from_currency_id"))
    t = ids.select(F.col("code").alias("to_code"), F.col("_id").alias("to_currency_id"))
    j = pages.join(f, "from_code", "left").join(t, "to_code", "left")
    return j.withColumn("resolved", F.col("from_currency_id").isNotNull() & F.col("to_currency_id").isNotNull())


def accepted_rates(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Accepted rate rows of resolved pages, with currency ids and fetch order columns."""
    p = pairs.where("resolved").select("page_id", "from_currency_id", "to_currency_id")
    return rows.where(F.col("reject_reason").isNull()).join(p, "page_id").select(
        *RATE_KEY, *RATE_VALUES, *RATE_ORDER
    )


def latest_rates(accepted: DataFrame) -> DataFrame:
    """One rate per (date, pair): the row of the latest fetch supplies all three rates, nulls included."""
    return first_per_key(accepted, RATE_KEY, RATE_ORDER, last=True).select(*RATE_KEY, *RATE_VALUES)


def upsert_rates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rates replace stored ones by key (all three values); ``action`` says what happened."""
    return upsert(stored, batch, RATE_KEY, RATE_VALUES)


def daily_rates(rates: DataFrame, end: date) -> DataFrame:
    """Gap-free daily rate per quoted currency (``to_currency_id``), carrying the last known rate forward to ``end``.

    ``rates`` should hold one base currency's pairs.

    Each stored rate covers the days up to the next stored rate of its currency
    (``lead`` over that currency's rates, a partition bounded by the calendar).
    """
    r = rates.select(F.col("to_currency_id").alias("currency_id"), "rate_date", F.col("average_rate").alias("rate"))
    w = Window.partitionBy("currency_id").orderBy("rate_date")
    r = r.withColumn("_next", F.lead("rate_date").over(w))
    last_day = F.coalesce(F.date_sub("_next", 1), F.lit(end))
    spans = r.where(F.col("rate_date") <= F.lit(end)).select(
        "currency_id", "rate", F.col("rate_date").alias("rate_date_used"),
        F.explode(F.sequence("rate_date", F.least(last_day, F.lit(end)))).alias("day"),
    )
    return spans.select(
        "currency_id", "day", "rate", "rate_date_used", (F.col("day") != F.col("rate_date_used")).alias("carried")
    )


def merge_currencies(stored: DataFrame, batch: DataFrame, start_id: int) -> DataFrame:
    """Currency options merged into the currency table: names updated, new codes added, none deleted."""
    s =stored.select("currency_id", "code", F.col("name").alias("_old"), "need_to_scrape", F.lit(True).alias("_s"))
    b = batch.select("code", F.col("name").alias("_new"), F.lit(True).alias("_b"))
    j = s.join(b, "code", "full_outer")
    known = j.where(F.col("_s").isNotNull()).select(
        "currency_id",
        "code",
        F.when(F.col("_b").isNotNull(), F.col("_new")).otherwise(F.col("_old")).alias("name"),
        "need_to_scrape",
        F.lit(False).alias("added"),
        (F.col("_b").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
    )
    new = j.where(F.col("_s").isNull()).select("code", F.col("_new").alias("name"))
    new = assign_ids(new, "currency_id", ["code"], start_id).select(
        "currency_id", "code", "name", F.lit(False).alias("need_to_scrape"),
        F.lit(True).alias("added"), F.lit(False).alias("changed"),
    )
    return known.unionByName(new)


def scrape_targets(currencies: DataFrame, base: str = "USD") -> DataFrame:
    """Currencies flagged for scraping, without the base currency; raises when none qualifies."""
    out = currencies.where(F.coalesce(F.col("need_to_scrape"), F.lit(False)) & (F.col("code") != base)).select(
        "currency_id", "code"
    )
    if out.isEmpty():
        raise ValueError("no currency is flagged for scraping; refusing to run an empty rate load")
    return out


def has_rows(df: DataFrame) -> DataFrame:
    """One row: whether ``df`` holds any row (reads at most one), and whether a bootstrap is needed."""
    probe = df.select(F.lit(1).alias("_one")).limit(1)
    out = probe.agg((F.count(F.lit(1)) > 0).alias("has_rows"))
    return out.withColumn("bootstrap", ~F.col("has_rows"))
