"""Daily price jobs: landed quote pages to raw prices, raw prices to standardized prices.

Every job reads whole tables and is a single DataFrame plan; the only Python
step is page parsing. Loads that append rows write them to a new location
under the session's shared folder (or ``target``) and return what was written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.functions.ids import assign_ids, next_id
from pricefold.functions.text import key
from pricefold.functions.units import unit_catalog
from pricefold.operators import conversion as C
from pricefold.operators import matching as M
from pricefold.operators import quotes as Q
from pricefold.operators.merge import absent_from, first_per_key
from pricefold.session import as_of, new_table_path
from pricefold.sources.html import page_tables, table_cells
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables

PAGE_COLS = ["page_id", "source", "page_date", "fetched_at"]
STD_KEY = ["source_id", "product_id", "location_id", "source_date"]
NULL_SAFE = ("location_id",)


# --- pages -> quote tables ------------------------------------------------------------

def single_pages(pages: DataFrame, keys: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The pages without their copies. Only pages that do repeat are shuffled, and nothing that is parsed from them.

    The ids of these are written first, so that their true size decides how they are joined.
    """
    repeated = write_new(pages.groupBy(*keys).count().where("count > 1").select(*keys), new_table_path(pages.sparkSession, "repeated_pages"))
    if repeated.isEmpty():
        return pages
    copies = pages.join(repeated, list(keys), "left_semi").dropDuplicates(list(keys))
    return pages.join(repeated, list(keys), "left_anti").unionByName(copies)


def parsed_pages(price_pages: DataFrame, landed_only: bool = False, copies: bool = False) -> DataFrame:
    """Per-table rows of price pages that carry html (only HTTP 200 pages with ``landed_only``), each page once unless ``copies``."""
    pages = price_pages.where(F.col("html").isNotNull())
    if landed_only:
        pages = pages.where(F.col("status") == 200)
    return page_tables(pages if copies else single_pages(pages), keep=PAGE_COLS)


def page_quotes(price_pages: DataFrame, landed_only: bool = False, dedupe: bool = True) -> DataFrame:
    """Target-day quotes of every page, one row per (page_id, table_idx, row_idx).

    With ``dedupe=False`` copies of a landed page repeat their quotes, for callers
    whose own keyed step collapses them without another shuffle.
    """
    qt = Q.quote_tables(parsed_pages(price_pages, landed_only, copies=not dedupe))
    return Q.target_quotes(qt, keep=["page_id", "source", "fetched_at"])


def html_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every table row of every price and rate page, as cell texts with page/table/row positions."""
    t = Tables(spark, folder)
    price = t.price_pages.where(F.col("html").isNotNull()).select(F.lit("price").alias("kind"), "page_id", "html")
    fx = t.fx_pages.select(F.lit("fx").alias("kind"), "page_id", "html")
    pages = single_pages(price.unionByName(fx), ("kind", "page_id"))
    return table_cells(page_tables(pages, keep=["kind", "page_id"]))


def quote_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of quote tables bound to header names, in long form."""
    t = Tables(spark, folder)
    qt = Q.quote_tables(parsed_pages(t.price_pages), date_col=None)
    return Q.table_rows(qt)


def header_day_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Day-named headers of each quote table and which one is the page's own day."""
    t = Tables(spark, folder)
    qt = Q.quote_tables(parsed_pages(t.price_pages))
    return Q.day_columns(qt)


def target_day_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity, sector and parsed price in the page's own day column."""
    t = Tables(spark, folder)
    return page_quotes(t.price_pages).select(
        "page_id", "table_idx", "row_idx", "product", "product_category", "price_text", "price_value", "price_date"
    )


def quote_price_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell under a day column, parsed to decimal(18,4), flagged when unreadable."""
    t = Tables(spark, folder)
    qt = Q.quote_tables(parsed_pages(t.price_pages))
    return Q.day_cells(qt)


def page_tables_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Quote tables unioned by header name into commodity, sectors and change text columns."""
    t = Tables(spark, folder)
    qt = Q.quote_tables(parsed_pages(t.price_pages), date_col=None)
    return Q.wide_rows(qt)


# --- matching and the raw load ---------------------------------------------------------

def product_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, each normalised configured name and the config id quotes match to."""
    t = Tables(spark, folder)
    return M.product_map(t.product_inputs, t.products, t.price_sources)


def _stored_map(t: Tables) -> DataFrame:
    """The product map, written once: its true size is then known, so it is broadcast only when small
    and the far larger quotes never are."""
    pmap = M.product_map(t.product_inputs, t.products, t.price_sources)
    return write_new(pmap, new_table_path(t.spark, "product_map"))


def quote_statuses(t: Tables, pages: DataFrame | None = None, stored_raw: DataFrame | None = None) -> DataFrame:
    """Quote statuses of ``pages`` (default: the stored landing table) against ``stored_raw``."""
    quotes = page_quotes(t.price_pages if pages is None else pages, landed_only=True, dedupe=False)
    return M.quote_statuses(
        quotes,
        M.source_keys(t.price_sources),
        _stored_map(t),
        t.raw_prices if stored_raw is None else stored_raw,
    )


def quote_match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Load status of every scraped quote row (inserted, stored, duplicate or a reject reason)."""
    t = Tables(spark, folder)
    return quote_statuses(t).select("page_id", "table_idx", "row_idx", "source_id", "product_config_id", "price_date", "status")


@dataclass
class RawLoad:
    statuses: DataFrame
    appended: DataFrame
    counts: DataFrame
    location: str


def _within_days(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored raw prices of the days that ``pages`` are for.

    Quotes carry their page's date, so only these can hold the same key; the bound
    prunes the stored side when the pages are recent.
    """
    lo, hi = pages.agg(F.min("page_date"), F.max("page_date")).first()
    return stored.where(F.col("price_date").between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False))


def load_raw_prices(spark: SparkSession, t: Tables, target: str, pages: DataFrame | None = None,
                    raw_prices: DataFrame | None = None) -> RawLoad:
    """Pages -> quotes -> statuses -> new raw rows, written under ``target``.

    Writes ``quote_status`` (one row per quote), ``raw_appended`` (the rows the
    raw table gains, ids above its current maximum) and ``outcome_counts``.
    ``pages`` and ``raw_prices`` stand in for the stored tables of these names.
    """
    pages = t.price_pages if pages is None else pages
    raw_prices = t.raw_prices if raw_prices is None else raw_prices
    statuses = write_new(
        quote_statuses(t, pages=pages, stored_raw=_within_days(raw_prices, pages)).select(
            "page_id", "table_idx", "row_idx", "source_id", "product_config_id", "price_date",
            "price_value", "product_category", "status",
        ),
        f"{target}/quote_status",
    )
    start = next_id(raw_prices, "raw_id")
    new_rows = assign_ids(M.raw_candidates(statuses), "raw_id", M.RAW_KEY, start)
    stamped = new_rows.select(
        "raw_id", *M.RAW_KEY, "price_value", "product_category",
        F.lit(as_of(spark)).cast("timestamp_ntz").alias("last_update"),
    )
    appended = write_new(stamped, f"{target}/raw_appended")
    counts = write_new(
        statuses.groupBy("status").agg(F.count(F.lit(1)).alias("rows")), f"{target}/outcome_counts"
    )
    return RawLoad(statuses, appended, counts, target)


def pages_to_raw_prices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed quote pages to raw price rows for configured commodities not yet stored."""
    t = Tables(spark, folder)
    load = load_raw_prices(spark, t, target or new_table_path(spark, "raw_load"))
    return load.appended.select("raw_id", *M.RAW_KEY, "price_value", "product_category")


def raw_price_insert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Insert-if-absent merge of the valid quote batch into the raw table, written to a new location."""
    t = Tables(spark, folder)
    target = target or new_table_path(spark, "raw_prices")
    appended = load_raw_prices(spark, t, f"{target}/load").appended
    cols = ["raw_id", *M.RAW_KEY, "price_value", "product_category"]
    merged = t.raw_prices.select(*cols, F.lit(False).alias("inserted")).unionByName(
        appended.select(*cols, F.lit(True).alias("inserted"))
    )
    return write_new(merged, f"{target}/merged")


def source_raw_prices(spark: SparkSession, folder: str, source_name: str = "  Meridian Commodity Desk ") -> DataFrame:
    """All stored raw prices of the source named ``source_name`` (any case, outer spaces ignored)."""
    t = Tables(spark, folder)
    wanted = t.price_sources.where(F.col("name") == key(F.lit(source_name))).select("source_id")
    return t.raw_prices.join(wanted, "source_id", "left_semi").select(
        "raw_id", "source_id", "product_config_id", "price_date", "price_value", "product_category", "last_update"
    )


def _valid_quotes(t: Tables) -> DataFrame:
    """Quotes of known products with a readable price, by raw key; copies of a landed page repeat theirs."""
    quotes = page_quotes(t.price_pages, landed_only=True, dedupe=False)
    sources = M.source_keys(t.price_sources)
    pmap = _stored_map(t)
    q = quotes.join(sources, key(quotes["source"]) == sources["source_key"])
    q = q.join(
        pmap.select("source_id", "name_key", "product_config_id"),
        (q["source_id"] == pmap["source_id"]) & (key(q["product"]) == pmap["name_key"]),
    ).drop(pmap["source_id"])
    return q.where(F.col("price_value").isNotNull()).select(*M.RAW_KEY, *M.FETCH_ORDER, "price_value")


def ignored_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that a source later quoted differently; the load keeps the first and ignores the revision.

    Stored prices and quotes meet in one aggregate over the raw key.
    """
    t = Tables(spark, folder)
    stored = _within_days(t.raw_prices, t.price_pages).select(*M.RAW_KEY, "raw_id", "price_value")
    both = _valid_quotes(t).unionByName(stored, allowMissingColumns=True)
    fetched = F.when(F.col("raw_id").isNull(), F.struct(*M.FETCH_ORDER))
    g = both.groupBy(*M.RAW_KEY).agg(
        F.min_by("price_value", "raw_id").alias("_stored"),
        F.min_by("price_value", fetched).alias("_first"),
        F.max_by(F.struct("price_value", "page_id"), fetched).alias("_latest"),
    )
    kept, latest = F.col("kept_price"), F.col("latest_price")
    revised = g.select(
        *M.RAW_KEY, F.coalesce("_stored", "_first").alias("kept_price"), F.col("_latest.price_value").alias("latest_price"),
        F.col("_latest.page_id").alias("page_id"), F.col("_stored").isNotNull().alias("stored"),
    ).where(kept != latest)
    change = F.try_divide((latest - kept).cast("double"), kept.cast("double")) * 100
    return revised.withColumn("change_pct", change)


def quote_change_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each quote's two day prices against the change its page states, to catch misread prices."""
    tables = Q.quote_tables(parsed_pages(Tables(spark, folder).price_pages))
    return Q.change_checks(tables)


def commodity_base_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What each configured commodity costs per base unit, per day, straight from the landed pages."""
    t = Tables(spark, folder)
    valid = _valid_quotes(t)
    first = first_per_key(valid, M.RAW_KEY, M.FETCH_ORDER)
    cfg = t.product_inputs.select(
        F.col("input_id").alias("product_config_id"), "product_id", "input_currency_id", "input_unit_id", "input_quantity"
    )
    j = (
        first.join(cfg, "product_config_id", "left")  # every quote has its config; a left join never broadcasts the quotes
        .join(t.products.select("product_id", F.col("name").alias("product")), "product_id", "left")
        .join(t.currencies.select(F.col("currency_id").alias("input_currency_id"), F.col("code").alias("currency")),
              "input_currency_id", "left")
        .join(t.measure_units.select(F.col("unit_id").alias("input_unit_id"), F.col("code").alias("unit_code")),
              "input_unit_id", "left")
    )
    conv = C.convert_units(j, unit_catalog(spark), unit_col="unit_code")
    return conv.select(
        "source_id", "product_config_id", "product", "price_date",
        F.col("price_value").alias("price"), "currency", "final_unit_code", "price_per_base_unit",
    )


# --- enrichment, conversion and the standardized load ------------------------------------

def _enriched(t: Tables) -> DataFrame:
    return C.enrich_raw(t.raw_prices, t.product_inputs, t.price_sources, t.currencies, t.measure_units)


def raw_price_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Raw prices joined to their configuration, source, currency and unit."""
    return _enriched(Tables(spark, folder))


def unit_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored unit code with its catalog category, base unit and factor."""
    return C.unit_factors(Tables(spark, folder).measure_units, unit_catalog(spark))


def unit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched raw price converted to its base unit."""
    conv = C.convert_units(_enriched(Tables(spark, folder)), unit_catalog(spark))
    return conv.select("raw_id", "expected_unit_code", "final_unit_code", "base_quantity", "si_price_value", "price_per_base_unit")


def conversion_input_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the converter's input that lack a price, unit code or quantity."""
    return C.check_conversion_input(_enriched(Tables(spark, folder)))


def base_unit_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored unit id of each converted row's base unit; skipped when there is none."""
    t = Tables(spark, folder)
    conv = C.convert_units(_enriched(t), unit_catalog(spark))
    return C.base_unit_ids(conv.select("raw_id", "final_unit_code"), t.measure_units).select(
        "raw_id", "final_unit_code", "unit_id", "skipped"
    )


def standard_candidates(spark: SparkSession, t: Tables, raw: DataFrame | None = None) -> DataFrame:
    """One standardized candidate per raw row with a config, with its skip reason (null when usable)."""
    cfg = t.product_inputs.select(
        F.col("input_id").alias("product_config_id"), "product_id", "location_id", "input_quantity", "expected_unit_id",
        F.col("input_currency_id").alias("currency_id"), "input_unit_id",
    )
    raw = (t.raw_prices if raw is None else raw).select("raw_id", "source_id", "product_config_id", "price_date", "price_value")
    j = raw.join(cfg, "product_config_id")
    j = j.join(t.measure_units.select(F.col("unit_id").alias("input_unit_id"), F.col("code").alias("_unit_code")),
               "input_unit_id", "left")
    j = j.join(t.currencies.select(F.col("currency_id"), F.col("code").alias("_cur_code")), "currency_id", "left")
    conv = C.convert_units(j, unit_catalog(spark), unit_col="_unit_code")
    ided = C.base_unit_ids(conv, t.measure_units)
    return ided.select(
        F.col("raw_id").alias("raw_data_id"),
        "source_id",
        "product_id",
        "location_id",
        F.when(F.col("input_quantity") != 0, F.col("input_quantity")).alias("quantity"),
        "unit_id",
        "expected_unit_id",
        F.col("price_value").alias("price"),
        "currency_id",
        "input_unit_id",
        "base_quantity",
        "price_per_base_unit",
        "si_price_value",
        F.when(F.col("_cur_code") == "USD", F.col("price_value")).cast("decimal(18,4)").alias("price_usd"),
        F.col("price_date").alias("source_date"),
        F.when(F.col("final_unit_code").isNull(), "no_base_unit")
        .when(F.col("unit_id").isNull(), "unknown_base_unit_code")
        .alias("skip_reason"),
    )


STD_COLS = [
    "std_id", "source_id", "product_id", "location_id", "quantity", "unit_id", "price", "currency_id",
    "input_unit_id", "base_quantity", "price_per_base_unit", "si_price_value", "price_usd", "source_date", "raw_data_id",
]


def new_standard(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Usable candidates whose key is not stored; the lowest raw_data_id of each key."""
    usable = candidates.where(F.col("skip_reason").isNull()).drop("skip_reason")
    return absent_from(first_per_key(usable, STD_KEY, ["raw_data_id"]), stored, STD_KEY, NULL_SAFE)


def standardize(candidates: DataFrame, stored: DataFrame, start_id: int) -> DataFrame:
    """The new standardized rows with their std_ids."""
    return assign_ids(new_standard(candidates, stored), "std_id", STD_KEY, start_id).select(*STD_COLS)


def standard_statuses(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Every candidate with its ``status``: the skip reason, duplicate, stored or inserted.

    Stored keys join as marker rows, so one window over the key decides all of them.
    """
    marks = stored.select(*STD_KEY).withColumn("_mark", F.lit(True))
    rows = candidates.withColumn("_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    # Skipped rows take no part; each is a partition of its own.
    own = F.when(F.col("skip_reason").isNotNull(), F.col("raw_data_id"))
    ordered = Window.partitionBy(*STD_KEY, own).orderBy("_mark", "raw_data_id")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select("*", F.row_number().over(ordered).alias("_rank"), F.max("_mark").over(whole).alias("_stored"))
    status = F.coalesce(
        "skip_reason", F.when(F.col("_rank") > 1, "duplicate").when(F.col("_stored"), "stored").otherwise("inserted")
    )
    return rows.where(~F.col("_mark")).withColumn("status", status).drop("_mark", "_rank", "_stored", "skip_reason")


def load_standard_prices(spark: SparkSession, t: Tables, target: str, raw_prices: DataFrame | None = None,
                         standard_prices: DataFrame | None = None) -> DataFrame:
    """Standardize raw prices; write every row's status, the appended rows and outcome counts under ``target``.

    ``raw_prices`` and ``standard_prices`` stand in for the stored tables of these names.
    """
    stored = t.standard_prices if standard_prices is None else standard_prices
    statuses = write_new(standard_statuses(standard_candidates(spark, t, raw_prices), stored), f"{target}/row_status")
    new = assign_ids(statuses.where("status = 'inserted'"), "std_id", STD_KEY, next_id(stored, "std_id")).select(*STD_COLS)
    appended = write_new(
        new.withColumn("last_update", F.lit(as_of(spark)).cast("timestamp_ntz")), f"{target}/standard_appended"
    )
    write_new(statuses.groupBy("status").agg(F.count(F.lit(1)).alias("rows")), f"{target}/outcome_counts")
    return appended


def raw_to_standard_prices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Standardize the whole raw history; write the appended rows and outcome counts under ``target``."""
    return load_standard_prices(spark, Tables(spark, folder), target or new_table_path(spark, "standard_load")).select(*STD_COLS)


def standard_price_insert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole standardized table after merging the candidates, written to a new location."""
    t = Tables(spark, folder)
    stored = t.standard_prices
    new = standardize(standard_candidates(spark, t), stored, next_id(stored, "std_id"))
    cols = ["std_id", "source_id", "product_id", "location_id", "source_date", "unit_id", "price_usd", "raw_data_id"]
    merged = stored.select(*cols, F.lit(False).alias("inserted")).unionByName(new.select(*cols, F.lit(True).alias("inserted")))
    return write_new(merged, target or new_table_path(spark, "standard_prices"))


def expected_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each standardized candidate converted to its config's expected unit when categories agree."""
    t = Tables(spark, folder)
    cands = new_standard(standard_candidates(spark, t), t.standard_prices)
    factors = C.unit_factors(t.measure_units, unit_catalog(spark))
    inp = factors.select(F.col("unit_id").alias("input_unit_id"), F.col("category").alias("_in_cat"))
    exp = factors.select(F.col("unit_id").alias("expected_unit_id"), F.col("category").alias("_ex_cat"),
                         F.col("factor").alias("_ex_factor"))
    j = (
        cands.select("raw_data_id", "base_quantity", "price", "expected_unit_id", "input_unit_id")
        .join(inp, "input_unit_id", "left")
        .join(exp, "expected_unit_id", "left")
    )
    ok = (F.col("_in_cat").isNotNull() & (F.col("_in_cat") == F.col("_ex_cat")) & F.col("base_quantity").isNotNull())
    qty = F.when(ok, F.col("base_quantity") * F.col("_ex_factor"))
    return j.select(
        "raw_data_id",
        "expected_unit_id",
        qty.alias("expected_quantity"),
        F.when(ok, F.try_divide(F.col("price").cast("double"), qty)).alias("price_per_expected_unit"),
        F.coalesce(ok, F.lit(False)).alias("convertible"),
    )
