"""Loads rerun against the table they appended to add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricefold.functions.ids import next_id
from pricefold.plans import prices
from pricefold.sources.tables import Tables


def test_raw_and_standardized_reruns_append_nothing(spark, root, scratch):
    folder = f"{root}/sf0.01"
    t = Tables(spark, folder)
    raw_new = prices.pages_to_raw_prices(spark, folder, target=f"{scratch}/raw")
    assert raw_new.count() > 0
    cols = ["raw_id", "source_id", "product_config_id", "price_date", "price_value", "product_category"]
    raw_after = t.raw_prices.select(*cols).unionByName(raw_new.select(*cols))
    again = prices.quote_statuses(t, stored_raw=raw_after)
    assert again.where(F.col("status") == "inserted").count() == 0

    std_new = prices.raw_to_standard_prices(spark, folder, target=f"{scratch}/std")
    assert std_new.count() > 0
    keys = ["std_id", "source_id", "product_id", "location_id", "source_date", "raw_data_id"]
    std_after = t.standard_prices.select(*keys).unionByName(std_new.select(*keys))
    rerun = prices.standardize(prices.standard_candidates(spark, t), std_after, next_id(std_after, "std_id"))
    assert rerun.count() == 0
