"""Scheduled loads of landed pages in a row, each building on the tables the one before it published."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.text import key
from pricefold.plans.fetching import planned_windows
from pricefold.plans.prices import load_raw_prices, load_standard_prices
from pricefold.session import new_table_path
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables

# Ends of the months that the landed pages of spring 2025 fall in.
RUN_DAYS = (date(2025, 4, 30), date(2025, 5, 31), date(2025, 6, 30))


def _published(stored: DataFrame, appended: list[DataFrame]) -> DataFrame:
    """A stored table with the rows that runs have published to it."""
    return reduce(DataFrame.unionByName, [a.select(*[c for c in stored.columns]) for a in appended], stored)


def successive_daily_runs(spark: SparkSession, folder: str, days: Sequence[date] = RUN_DAYS, target: str | None = None) -> DataFrame:
    """Run the daily load on each of ``days``; return each run's windows and row counts by source.

    A run plans from the last standardized day, loads the pages of its window that had landed
    by then, and standardizes the raw table. What it appends is written under ``target`` and is
    part of the tables that the next run reads. Override dates of a source hold in the first run only.
    """
    t = Tables(spark, folder)
    target = target or new_table_path(spark, "daily_runs")
    names = t.price_sources.select("source_id", key("name").alias("_name"))
    raw_added, standard_added, reports = [], [], []
    for day in days:
        out = f"{target}/{day}"
        raw, standard = _published(t.raw_prices, raw_added), _published(t.standard_prices, standard_added)
        windows = write_new(planned_windows(spark, t, standard, overrides=not reports, day=day).join(names, "source_id"), f"{out}/windows")
        landed = t.price_pages.where(F.to_date("fetched_at") <= F.lit(day))
        inside = (key("source") == F.col("_name")) & F.col("page_date").between(F.col("window_start"), F.col("window_end"))
        pages = landed.join(windows.select("_name", "window_start", "window_end"), inside, "left_semi")
        read = landed.select("page_id", "source", "page_date").join(windows, inside).groupBy("source_id").agg(
            F.count_distinct("page_id").alias("pages")
        )
        raw_added.append(load_raw_prices(spark, t, f"{out}/raw", pages, raw).appended)
        standard_added.append(load_standard_prices(spark, t, f"{out}/standard", _published(raw, raw_added[-1:]), standard))
        report = windows.select(F.lit(day).alias("run_day"), "source_id", "window_start", "window_end").join(read, "source_id", "left")
        for name, rows in (("raw_added", raw_added[-1]), ("standard_added", standard_added[-1])):
            report = report.join(rows.groupBy("source_id").agg(F.count(F.lit(1)).alias(name)), "source_id", "left")
        reports.append(write_new(report.na.fill(0, ["pages", "raw_added", "standard_added"]), f"{out}/report"))
    columns = ["run_day", "source_id", "window_start", "window_end", "pages", "raw_added", "standard_added"]
    return reduce(DataFrame.unionByName, reports).select(*columns)
