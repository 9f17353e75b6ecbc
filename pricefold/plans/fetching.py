"""Fetch planning jobs: windows, daily and rate requests, resume lists and landing-table checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators import planning as PL
from pricefold.plans.prices import page_quotes
from pricefold.session import as_of, default_start, new_table_path
from pricefold.sources.fetch import Transport, fetch_pages
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables


def planned_windows(spark: SparkSession, t: Tables, standard_prices: DataFrame | None = None, overrides: bool = True,
                    day: date | None = None) -> DataFrame:
    """Each source's days to fetch on ``day`` (default: the session's), by the standardized table as given.

    Without ``overrides`` the sources' own start and end dates are left aside.
    """
    sources = t.price_sources
    if not overrides:
        sources = sources.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("start_date", "end_date")})
    stored = t.standard_prices if standard_prices is None else standard_prices
    return PL.extraction_windows(sources, stored, day or as_of(spark), default_start(spark))


def extraction_windows(spark: SparkSession, folder: str) -> DataFrame:
    """For every source, the day range the next daily run must fetch and the rule that set it."""
    return planned_windows(spark, Tables(spark, folder))


def standard_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest standardized day and row count of every source that has standardized rows."""
    return PL.high_water_marks(Tables(spark, folder).standard_prices)


def daily_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One request per source and day inside its extraction window, with the page URL."""
    t = Tables(spark, folder)
    return PL.daily_requests(t.price_sources, planned_windows(spark, t))


def unfetched_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Planned daily requests with no successful landed page yet, and their failed fetch count."""
    t = Tables(spark, folder)
    return PL.unfetched(PL.daily_requests(t.price_sources, planned_windows(spark, t)), t.price_sources, t.price_pages)


def latest_page_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """One successful page per source, day and URL: the latest fetch."""
    return PL.latest_pages(Tables(spark, folder).price_pages)


def fetch_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages per source and outcome: failed, no_table or loaded."""
    t = Tables(spark, folder)
    return PL.fetch_outcome_counts(t.price_pages, page_quotes(t.price_pages, dedupe=False).select("page_id"))


def fx_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Historical rate requests for every target currency, year and third of a year."""
    return PL.fx_requests(Tables(spark, folder).currencies, as_of(spark))


def plan_and_fetch(spark: SparkSession, folder: str, transport: Transport, partitions: int | None = None,
                   min_wait: float = 4.0, max_wait: float = 10.0,
                   standard_prices: DataFrame | None = None, overrides: bool = True) -> DataFrame:
    """The planned daily requests, fetched, as rows of the page landing table (not yet written).

    ``standard_prices`` replaces the stored table as the one that says which days are loaded;
    without ``overrides`` the sources' own start and end dates are left aside.

    A page id is derived from (source, day, fetch time), so a refetch of a day is a
    page of its own while copies of one fetch share their id. Write the result
    once before reusing it: each evaluation fetches again.
    """
    t = Tables(spark, folder)
    reqs = PL.daily_requests(t.price_sources, planned_windows(spark, t, standard_prices, overrides)).join(
        t.price_sources.select("source_id", F.col("name").alias("source")), "source_id"
    )
    fetched = fetch_pages(reqs, transport, partitions=partitions, min_wait=min_wait, max_wait=max_wait)
    return fetched.select(
        F.xxhash64("source_id", "request_date", "fetched_at").alias("page_id"),
        "source",
        F.col("request_date").alias("page_date"),
        "url",
        "fetched_at",
        "status",
        "attempts",
        "error",
        "html",
    )


def fetch_daily_pages(spark: SparkSession, folder: str, transport: Transport, target: str | None = None,
                      partitions: int | None = None, min_wait: float = 4.0, max_wait: float = 10.0) -> DataFrame:
    """Fetch every planned daily request once and write the landing table of pages."""
    landing = plan_and_fetch(spark, folder, transport, partitions=partitions, min_wait=min_wait, max_wait=max_wait)
    return write_new(landing, target or new_table_path(spark, "price_pages"))
