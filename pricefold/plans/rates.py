"""Exchange-rate jobs: currency list and options, rate pages to a daily rate table, USD prices."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.functions.ids import next_id
from pricefold.operators import fx as FX
from pricefold.operators.planning import fx_requests
from pricefold.functions.units import unit_catalog
from pricefold.operators.conversion import convert_units, unit_factors
from pricefold.plans.prices import (
    commodity_base_unit_prices, load_raw_prices, new_standard, raw_price_enriched, standard_candidates
)
from pricefold.session import as_of, new_table_path
from pricefold.sources.fetch import fetch_pages
from pricefold.sources.html import page_tables, select_options
from pricefold.sources.store import write_new
from pricefold.sources.tables import SCHEMAS, Tables

FX_PAGE_COLS = ["page_id", "from_code", "to_code", "fetched_at"]
# Seconds to wait after a page that holds rates before asking for the next one.
RATE_PAGE_PAUSE = 5
# Stored rates are those fetched before this time; later pages form the upsert batch.
UPSERT_CUTOFF = datetime(2025, 7, 5)


def currency_bootstrap_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the currency table is empty, so it must be filled from scraped options first."""
    return FX.has_rows(Tables(spark, folder).currencies)


def scrape_currency_list(spark: SparkSession, folder: str) -> DataFrame:
    """Target currency codes for a rate run, from the currency table's scrape flags."""
    return FX.scrape_targets(Tables(spark, folder).currencies)


def _options(t: Tables) -> DataFrame:
    return FX.currency_options(select_options(t.fx_pages, "C1"))


def currency_options(spark: SparkSession, folder: str) -> DataFrame:
    """The currency codes and names offered by the rate pages' first select named C1."""
    return _options(Tables(spark, folder))


def currency_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge scraped currency options into the currency table and write the result to a new location."""
    t = Tables(spark, folder)
    merged = FX.merge_currencies(t.currencies, _options(t), next_id(t.currencies, "currency_id"))
    return write_new(merged, target or new_table_path(spark, "currencies"))


def fx_pair_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each rate page's currency codes resolved to currency ids."""
    t = Tables(spark, folder)
    return FX.resolve_pairs(t.fx_pages.select("page_id", "from_code", "to_code"), t.currencies).select(
        "page_id", "from_code", "to_code", "from_currency_id", "to_currency_id", "resolved"
    )


def _rate_rows(pages: DataFrame) -> DataFrame:
    return FX.rate_rows(page_tables(pages, keep=FX_PAGE_COLS))


def fx_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every rate page, typed, or with the reason it is rejected."""
    rows = _rate_rows(Tables(spark, folder).fx_pages)
    return rows.select(
        "page_id", "table_idx", "row_idx", "from_code", "to_code", "rate_date", "min_rate", "average_rate", "max_rate",
        "reject_reason",
    )


def _outcomes(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    j = rows.join(pairs.select("page_id", "resolved"), "page_id", "left")
    outcome = F.coalesce(
        F.col("reject_reason"), F.when(~F.coalesce(F.col("resolved"), F.lit(False)), "unknown_pair"), F.lit("accepted")
    )
    return j.groupBy("page_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def fx_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-page rows counted by page and outcome: accepted, unknown_pair or the reject reason."""
    t = Tables(spark, folder)
    pairs = FX.resolve_pairs(t.fx_pages.select("page_id", "from_code", "to_code"), t.currencies)
    return _outcomes(_rate_rows(t.fx_pages), pairs)


def rates_from_pages(pages: DataFrame, currencies: DataFrame, rows_target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(merged daily rates, per-page outcome counts) for a set of rate pages.

    With ``rows_target`` the typed rows are written there first, so both results share one parse.
    """
    rows = _rate_rows(pages)
    if rows_target:
        rows = write_new(rows, rows_target)
    pairs = FX.resolve_pairs(pages.select("page_id", "from_code", "to_code"), currencies)
    return FX.latest_rates(FX.accepted_rates(rows, pairs)), _outcomes(rows, pairs)


def _load_counts(outcomes: DataFrame, inserted: int) -> DataFrame:
    """Rate-page rows by outcome; accepted rows either inserted a rate or updated one, so the counts add up."""
    total = outcomes.groupBy("outcome").agg(F.sum("rows").alias("rows"))

    def count(name, rows) -> Column:
        return F.struct(name.alias("outcome"), rows.cast("bigint").alias("rows"))

    rows = F.col("rows")
    accepted = F.array(count(F.lit("inserted"), F.lit(inserted)), count(F.lit("updated"), rows - inserted))
    return total.select(F.inline(F.when(F.col("outcome") == "accepted", accepted).otherwise(F.array(count(F.col("outcome"), rows)))))


def fx_pages_to_rates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All rate pages merged into one daily rate table; later fetches overwrite earlier ones.

    Writes the rate table, the per-page outcomes and the counts of inserted, updated and rejected rows under ``target``.
    """
    t = Tables(spark, folder)
    target = target or new_table_path(spark, "fx_load")
    rates, outcomes = rates_from_pages(t.fx_pages, t.currencies, f"{target}/rate_rows")
    written = write_new(rates, f"{target}/exchange_rates")
    write_new(_load_counts(write_new(outcomes, f"{target}/page_outcomes"), written.count()), f"{target}/outcome_counts")
    return written


def fx_rate_upsert(spark: SparkSession, folder: str, target: str | None = None, cutoff: datetime = UPSERT_CUTOFF) -> DataFrame:
    """Upsert rates of pages fetched from ``cutoff`` on into the table built from earlier pages."""
    t = Tables(spark, folder)
    early = t.fx_pages.where(F.col("fetched_at") < F.lit(cutoff))
    late = t.fx_pages.where(F.col("fetched_at") >= F.lit(cutoff))
    stored, _ = rates_from_pages(early, t.currencies)
    batch, _ = rates_from_pages(late, t.currencies)
    merged = FX.upsert_rates(stored, batch)
    return write_new(merged, target or new_table_path(spark, "exchange_rates"))


# Order of the query parameters in a historical-rate request URL.
FX_PARAM_ORDER = ("C1", "C2", "DD1", "MM1", "YYYY1", "DD2", "MM2", "YYYY2", "A", "B", "I", "P")


def rate_request_urls(requests: DataFrame, base_url: str) -> DataFrame:
    """Adds ``url``: the base URL with the request's parameters as a query string, in a fixed order."""
    pairs = [F.concat(F.lit(f"{k}="), F.url_encode(F.col("params")[k])) for k in FX_PARAM_ORDER]
    return requests.withColumn("url", F.concat(F.lit(base_url + "?"), F.array_join(F.array(*pairs), "&")))


def rate_pages(spark: SparkSession, currencies: DataFrame, transport, base_url: str, target: str,
               partitions: int | None = None, min_wait: float = 4.0, max_wait: float = 10.0, wait: bool = True) -> DataFrame:
    """Fetch the historical-rate pages planned from ``currencies`` and write them to ``target``.

    Rows follow the stored rate-page layout (page id derived from the pair and
    period, so a rerun gives the same ids) plus the fetch status, attempts and error.
    """
    reqs = rate_request_urls(fx_requests(currencies, as_of(spark)), base_url).drop("params")
    return requested_rate_pages(reqs, transport, target, partitions, min_wait, max_wait, wait)


def requested_rate_pages(reqs: DataFrame, transport, target: str, partitions: int | None = None, min_wait: float = 4.0,
                         max_wait: float = 10.0, wait: bool = True, url_col: str = "url") -> DataFrame:
    """Fetch planned rate requests and write them to ``target``; the transport is asked for ``url_col``."""
    fetched = fetch_pages(reqs, transport, partitions=partitions, url_col=url_col, min_wait=min_wait, max_wait=max_wait,
                          pause=lambda html: RATE_PAGE_PAUSE if FX.page_has_rates(html) else 0, wait=wait)
    landing = fetched.select(
        F.xxhash64("from_code", "to_code", "year", "from_month").alias("page_id"),
        "from_code",
        "to_code",
        F.make_date("year", "from_month", F.lit(1)).alias("period_start"),
        F.last_day(F.make_date("year", "to_month", F.lit(1))).alias("period_end"),
        "url",
        "fetched_at",
        "html",
        "status",
        "attempts",
        "error",
        "pause_seconds",
    )
    return write_new(landing, target)


def fetch_rate_pages(spark: SparkSession, folder: str, transport, base_url: str, target: str | None = None,
                     partitions: int | None = None, min_wait: float = 4.0, max_wait: float = 10.0, wait: bool = True) -> DataFrame:
    """Fetch every planned historical-rate page once and write the landing table of rate pages."""
    return rate_pages(spark, Tables(spark, folder).currencies, transport, base_url,
                      target or new_table_path(spark, "fx_pages"), partitions, min_wait, max_wait, wait)


def load_exchange_rates(spark: SparkSession, folder: str, transport, base_url: str, options_url: str,
                        stored_rates: DataFrame | None = None, target: str | None = None,
                        min_wait: float = 4.0, max_wait: float = 10.0, wait: bool = True) -> DataFrame:
    """The whole rate load: bootstrap currencies if empty, fetch every rate page, parse, upsert.

    Writes under ``target``: the currency table (bootstrapped or as stored), the
    landing table of rate pages, per-page outcomes, counts of inserted, updated
    and rejected rows, and the merged rate table, which is returned. ``stored_rates`` is the rate table to merge into
    (empty when not given).
    """
    target = target or new_table_path(spark, "fx_load")
    currencies = Tables(spark, folder).currencies
    if FX.has_rows(currencies).first().bootstrap:
        page = spark.createDataFrame([(0, options_url)], "page_id bigint, url string")
        fetched = write_new(fetch_pages(page, transport, min_wait=min_wait, max_wait=max_wait, wait=wait), f"{target}/options_page")
        options = FX.currency_options(select_options(fetched, "C1"))
        currencies = FX.merge_currencies(currencies, options, 1).drop("added", "changed").withColumn(
            "last_update", F.lit(as_of(spark)).cast("timestamp_ntz")
        )
    currencies = write_new(currencies, f"{target}/currencies")
    pages = rate_pages(spark, currencies, transport, base_url, f"{target}/fx_pages", min_wait=min_wait, max_wait=max_wait,
                       wait=wait)
    batch, outcomes = rates_from_pages(pages, currencies, f"{target}/rate_rows")
    stored = stored_rates if stored_rates is not None else spark.createDataFrame([], SCHEMAS["exchange_rates"])
    merged = write_new(FX.upsert_rates(stored, batch), f"{target}/exchange_rates")
    inserted = merged.where("action = 'inserted'").count()
    write_new(_load_counts(write_new(outcomes, f"{target}/page_outcomes"), inserted), f"{target}/outcome_counts")
    return merged


def _usd_daily(spark: SparkSession, t: Tables) -> DataFrame:
    rates, _ = rates_from_pages(t.fx_pages, t.currencies)
    usd = t.currencies.where(F.col("code") == "USD").select(F.col("currency_id").alias("from_currency_id"))
    from_usd = rates.join(usd, "from_currency_id", "left_semi")
    return FX.daily_rates(from_usd, as_of(spark) - timedelta(days=1))


def daily_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """A rate for every day and currency quoted against USD, carried forward over gaps."""
    return _usd_daily(spark, Tables(spark, folder))


def usd_base_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The per-base-unit prices of the landed pages in US dollars, at the day's carried-forward rate.

    USD quotes use rate 1; a currency with no rate on or before the day gives nulls.
    """
    t = Tables(spark, folder)
    quotes = commodity_base_unit_prices(spark, folder)
    codes = t.currencies.groupBy(F.col("code").alias("currency")).agg(F.min("currency_id").alias("currency_id"))
    rates = _usd_daily(spark, t).select("currency_id", F.col("day").alias("price_date"), F.col("rate").alias("_rate"))
    j = quotes.join(codes, "currency", "left").join(rates, ["currency_id", "price_date"], "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("_rate"))
    return j.select(
        "source_id", "product_config_id", "product", "price_date", "currency", "final_unit_code",
        rate.alias("rate"),
        F.try_divide(F.col("price").cast("double"), rate).alias("price_usd"),
        F.try_divide(F.col("price_per_base_unit"), rate).alias("usd_per_base_unit"),
    )


def usd_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized prices in US dollars at the day's USD rate of their input currency."""
    t = Tables(spark, folder)
    std = new_standard(standard_candidates(spark, t), t.standard_prices)
    usd_ids = t.currencies.where(F.col("code") == "USD").select(F.col("currency_id"), F.lit(True).alias("_usd"))
    rates = _usd_daily(spark, t).select("currency_id", F.col("day").alias("source_date"), F.col("rate").alias("_rate"))
    j = std.join(usd_ids, "currency_id", "left").join(rates, ["currency_id", "source_date"], "left")
    rate = F.when(F.col("_usd"), F.lit(1.0)).otherwise(F.col("_rate"))
    return j.select(
        "source_id", "product_id", "location_id", "source_date", "currency_id",
        rate.alias("rate"),
        F.try_divide(F.col("price").cast("double"), rate).alias("price_usd"),
        F.try_divide(F.col("price_per_base_unit"), rate).alias("usd_per_base_unit"),
    )


def upload_price_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The latest price of every configuration flagged for upload, in US dollars per expected unit, with readable names.

    Prices that the landed pages add to the stored ones count too; they are written under ``target``.
    """
    t = Tables(spark, folder)
    flagged = t.product_inputs.where("upload_on_pr").withColumnRenamed("input_id", "product_config_id")
    columns = ["product_config_id", "price_date", "raw_id", "price_value"]
    added = load_raw_prices(spark, t, target or new_table_path(spark, "upload_feed")).appended
    prices = t.raw_prices.select(*columns).unionByName(added.select(*columns)).join(flagged, "product_config_id", "left_semi")
    latest = prices.groupBy("product_config_id").agg(
        F.max_by(F.struct("price_date", "price_value"), F.struct("price_date", -F.col("raw_id"))).alias("_last")
    ).select("product_config_id", "_last.*")
    units = unit_factors(t.measure_units, unit_catalog(spark))
    unit = lambda side: units.select(F.col("unit_id").alias(f"{side}_unit_id"), *[F.col(c).alias(f"_{side}_{c}") for c in ("code", "category", "factor")])
    rates = _usd_daily(spark, t).select(F.col("currency_id").alias("input_currency_id"), F.col("day").alias("price_date"), "rate")
    j = latest.join(flagged.drop("last_update"), "product_config_id").join(rates, ["input_currency_id", "price_date"], "left")
    names = [("price_sources", "source_id", "name", "source"), ("products", "product_id", "name", "product"), ("locations", "location_id", "name", "location")]
    for table, id_col, name, alias in names:
        j = j.join(t[table].select(id_col, F.col(name).alias(alias)), id_col, "left")
    j = j.join(t.currencies.select(F.col("currency_id").alias("input_currency_id"), F.col("code").alias("currency")), "input_currency_id", "left")
    j = j.join(unit("input"), "input_unit_id", "left").join(unit("expected"), "expected_unit_id", "left")
    usd = F.try_divide(F.col("price_value").cast("double"), F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("rate")))
    quantity = F.col("input_quantity").cast("double") / F.col("_input_factor") * F.col("_expected_factor")
    return j.select(
        F.col("product_config_id").alias("input_id"), "source", "product", "location", "price_date", F.col("price_value").alias("price"),
        "currency", F.col("_expected_code").alias("expected_unit"), usd.alias("price_usd"),
        F.when(F.col("_input_category") == F.col("_expected_category"), F.try_divide(usd, quantity)).alias("usd_per_expected_unit"),
    )


def monthly_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's monthly price in US dollars per base unit over all sources, with the change from the month before.

    Prices without a base unit or without a dollar rate on their day are left out.
    """
    t = Tables(spark, folder)
    prices = convert_units(raw_price_enriched(spark, folder), unit_catalog(spark)).where("price_per_base_unit is not null")
    rates = _usd_daily(spark, t).select(F.col("currency_id").alias("input_currency_id"), F.col("day").alias("price_date"), "rate")
    j = prices.join(rates, ["input_currency_id", "price_date"], "left")
    rate = F.when(F.col("expected_currency_code") == "USD", F.lit(1.0)).otherwise(F.col("rate"))
    usd = j.select(
        "product_id", F.col("final_unit_code").alias("unit"), F.trunc("price_date", "month").alias("month"), "source_id",
        F.try_divide("price_per_base_unit", rate).alias("usd"),
    ).where("usd is not null")
    # Summed per source first, so that counting the sources needs no second copy of the rows.
    by_source = usd.groupBy("product_id", "unit", "month", "source_id").agg(
        F.sum("usd").alias("_sum"), F.min("usd").alias("_low"), F.max("usd").alias("_high"), F.count(F.lit(1)).alias("_n")
    )
    months = by_source.groupBy("product_id", "unit", "month").agg(
        (F.sum("_sum") / F.sum("_n")).alias("average_usd"), F.min("_low").alias("lowest_usd"), F.max("_high").alias("highest_usd"),
        F.sum("_n").alias("quotes"), F.count(F.lit(1)).alias("sources"),
    )
    history = Window.partitionBy("product_id", "unit").orderBy("month")
    before = F.when(F.lag("month").over(history) == F.add_months("month", -1), F.lag("average_usd").over(history))
    return months.withColumn("change_pct", F.try_divide(F.col("average_usd") - before, before) * 100)
