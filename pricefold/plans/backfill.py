"""Price history for newly configured commodities, from the pages that have already landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.units import unit_catalog
from pricefold.operators.conversion import convert_units
from pricefold.plans.inputs import load_uploads
from pricefold.plans.prices import load_raw_prices, load_standard_prices
from pricefold.session import new_table_path
from pricefold.sources.tables import Tables


def workbook_price_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the uploaded workbook files, then load and standardize what landed pages quote for the new configurations.

    All appended rows and the status of every workbook row are written under ``target``. Returned are the new
    raw prices of new configurations, converted to the base unit, and whether each got a standardized row:
    none does whose key is taken or whose unit has no stored base unit. Once the appended rows
    are part of the stored tables, a further run adds nothing. An unreadable file stops no other.
    """
    stored = Tables(spark, folder)
    target = target or new_table_path(spark, "price_backfill")
    configs = load_uploads(spark, stored, f"{target}/workbooks")

    def enlarged(table: str, appended: str) -> DataFrame:
        return stored[table].unionByName(spark.read.parquet(f"{target}/workbooks/{appended}"), allowMissingColumns=True)

    t = stored.replaced(
        products=enlarged("products", "products_appended"),
        price_sources=enlarged("price_sources", "sources_appended"),
        product_inputs=enlarged("product_inputs", "product_inputs_appended"),
    )
    raw = load_raw_prices(spark, t, f"{target}/raw").appended
    standard = load_standard_prices(spark, t, f"{target}/standard", t.raw_prices.unionByName(raw))

    rows = (
        raw.select("raw_id", "product_config_id", "price_date", "price_value")
        .join(configs.withColumnRenamed("input_id", "product_config_id"), "product_config_id")
        .join(t.products.select("product_id", F.col("name").alias("product")), "product_id")
        .join(t.price_sources.select("source_id", F.col("name").alias("source")), "source_id")
        .join(t.measure_units.select(F.col("unit_id").alias("input_unit_id"), F.col("code").alias("_unit")), "input_unit_id")
        .join(standard.select(F.col("raw_data_id").alias("raw_id"), F.lit(True).alias("_standard")), "raw_id", "left")
    )
    return convert_units(rows, unit_catalog(spark), unit_col="_unit").select(
        "source", "product", "location_id", "input_unit_id", "price_date", "price_value", "final_unit_code", "price_per_base_unit",
        F.coalesce("_standard", F.lit(False)).alias("standardized"),
    )
