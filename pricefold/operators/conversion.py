"""Raw price enrichment and unit conversion to base units.

Prices are converted in double precision. The quoted price is for
``input_quantity`` of the input unit; with ``factor`` units per base unit,
that is ``base_quantity = input_quantity / factor`` base units, so
``price_per_base_unit = price / base_quantity``. ``si_price_value`` keeps the
scaled figure the original loader stored (``price * base_quantity``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions.text import key
from pricefold.functions.units import lookup_units


def unit_factors(measure_units: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every stored unit with its catalog category, base unit and factor (nulls when unknown)."""
    u = measure_units.select("unit_id", "code")
    return lookup_units(u, "code", catalog).select("unit_id", "code", "category", "base_unit", "factor")


def enrich_raw(raw: DataFrame, inputs: DataFrame, sources: DataFrame, currencies: DataFrame, units: DataFrame) -> DataFrame:
    """Raw prices with their config, currency code and input-unit code (the converter's input).

    Inner joins to the config and its source, left joins to currency and unit.
    """
    cfg = inputs.select(
        F.col("input_id").alias("product_config_id"),
        F.col("source_id").alias("_cfg_source"),
        "product_id",
        "input_currency_id",
        "input_unit_id",
        "input_quantity",
        "location_id",
    )
    r = raw.select("raw_id", "source_id", "product_config_id", "price_date", "price_value", "product_category")
    j = r.join(cfg, "product_config_id").join(
        sources.select(F.col("source_id").alias("_cfg_source")), "_cfg_source"
    )
    cur = currencies.select(F.col("currency_id").alias("input_currency_id"), F.col("code").alias("expected_currency_code"))
    unit = units.select(F.col("unit_id").alias("input_unit_id"), F.col("code").alias("expected_unit_code"))
    j = j.join(cur, "input_currency_id", "left").join(unit, "input_unit_id", "left")
    return j.select(
        "raw_id",
        "source_id",
        "product_id",
        "price_date",
        "price_value",
        "product_category",
        "product_config_id",
        "input_currency_id",
        "expected_currency_code",
        "input_unit_id",
        "expected_unit_code",
        "input_quantity",
        "location_id",
    )


def convert_units(df: DataFrame, catalog: DataFrame, unit_col: str = "expected_unit_code",
                  price_col: str = "price_value", quantity_col: str = "input_quantity") -> DataFrame:
    """Add final_unit_code, base_quantity, si_price_value and price_per_base_unit.

    The unit alone decides the base unit; an unknown or null one gives nulls in these columns. A
    quantity of 0 gives a base quantity and scaled price of 0 and no price per base unit; a null
    quantity only the base unit. The row always stays.
    """
    j = lookup_units(df, unit_col, catalog, prefix="_u_")
    base_qty = F.col(quantity_col).cast("double") / F.col("_u_factor")
    price = F.col(price_col).cast("double")
    return j.select(
        *df.columns,
        F.col("_u_base_unit").alias("final_unit_code"),
        base_qty.alias("base_quantity"),
        (price * base_qty).alias("si_price_value"),
        F.try_divide(price, base_qty).alias("price_per_base_unit"),
    )


def check_conversion_input(df: DataFrame, required=("price_value", "expected_unit_code", "input_quantity")) -> DataFrame:
    """Fail when a required column is missing; list rows where any required value is null."""
    missing_cols = [c for c in required if c not in df.columns]
    if missing_cols:
        raise ValueError(f"conversion input lacks columns: {', '.join(missing_cols)}")
    flags = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return df.select("raw_id", flags.alias("missing")).where(F.size("missing") > 0)


def base_unit_ids(converted: DataFrame, measure_units: DataFrame) -> DataFrame:
    """Stored unit id of each row's base unit (lowest id among case-insensitive matches)."""
    ids = measure_units.groupBy(key("code").alias("_k")).agg(F.min("unit_id").alias("unit_id"))
    j = converted.join(ids, key(converted["final_unit_code"]) == F.col("_k"), "left")
    return j.select(*converted.columns, "unit_id").withColumn("skipped", F.col("unit_id").isNull())
