"""Uploaded configuration workbooks: row cleaning, dimension get-or-create and resolution, field rules.

Workbook rows arrive as text cells with their file name and sheet row number
(see :mod:`pricefold.sources.workbook` for reading ``.xlsx`` files). The
order rules ("earlier key wins") use ``(file_name, row_num)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions.text import clean_text, key, parse_flag, parse_number, ustrip
from pricefold.operators.merge import absent_from, first_per_key

ROW_KEY = ["file_name", "row_num"]
CONFIG_KEY = ["source_id", "product_id", "input_unit_id", "location_id"]


def clean_rows(sheet_rows: DataFrame) -> DataFrame:
    """Trimmed names (case kept, empty as null), parsed quantity and flag, and a status per row."""
    # A quantity that the configuration table cannot hold is no quantity.
    q = parse_number("current_quantity")
    quantity = F.when(q.try_cast("decimal(18,4)").isNotNull(), q)
    product = clean_text("product")
    return sheet_rows.select(
        *ROW_KEY,
        product.alias("product"),
        clean_text("location").alias("location"),
        clean_text("source").alias("source"),
        clean_text("current_currency").alias("currency"),
        clean_text("current_unit").alias("unit"),
        quantity.alias("quantity"),
        parse_flag("upload_on_pr").alias("flag"),
        F.when(product.isNull(), "blank_product").when(quantity.isNull(), "bad_quantity").otherwise("ok").alias("status"),
    )


def missing_dimensions(ok_rows: DataFrame, products: DataFrame, price_sources: DataFrame) -> DataFrame:
    """Product names (exact) and source keys used by workbook rows but absent from their tables."""
    new_products = (
        ok_rows.select(F.col("product").alias("name")).where(F.col("name").isNotNull()).distinct()
        .join(products.select("name"), "name", "left_anti")
        .select(F.lit("product").alias("kind"), "name")
    )
    new_sources = (
        ok_rows.select(key("source").alias("name")).where(F.col("name").isNotNull()).distinct()
        .join(price_sources.select(key("name").alias("name")), "name", "left_anti")
        .select(F.lit("source").alias("kind"), "name")
    )
    return new_products.unionByName(new_sources)


def resolve_rows(ok_rows: DataFrame, products: DataFrame, price_sources: DataFrame, locations: DataFrame,
                 currencies: DataFrame, units: DataFrame) -> DataFrame:
    """Ids for each row's five names and the first unknown one as ``reason`` (null when all resolve)."""
    prod = products.groupBy("name").agg(F.min("product_id").alias("product_id"))
    src = price_sources.groupBy(key("name").alias("_skey")).agg(F.min("source_id").alias("source_id"))
    loc = locations.groupBy("name").agg(F.min("location_id").alias("location_id"))
    cur = currencies.groupBy("code").agg(F.min("currency_id").alias("currency_id"))
    unit = units.groupBy("code").agg(F.min("unit_id").alias("unit_id"))
    r = ok_rows.withColumn("_skey", key("source"))
    j = (
        r.join(prod.withColumnRenamed("name", "product"), "product", "left")
        .join(src, "_skey", "left")
        .join(loc.withColumnRenamed("name", "location"), "location", "left")
        .join(cur.withColumnRenamed("code", "currency"), "currency", "left")
        .join(unit.withColumnRenamed("code", "unit"), "unit", "left")
    )
    # A blank source cell names no source to create, so the row cannot load.
    reason = (
        F.when(F.col("location_id").isNull(), "unknown_location")
        .when(F.col("currency_id").isNull(), "unknown_currency")
        .when(F.col("unit_id").isNull(), "unknown_unit")
        .when(F.col("source_id").isNull(), "unknown_source")
    )
    return j.drop("_skey").withColumn("reason", reason)


def new_configs(resolved: DataFrame, product_inputs: DataFrame) -> DataFrame:
    """Configs for resolved rows whose key is neither stored nor taken by an earlier row."""
    cand = resolved.where(F.col("reason").isNull()).select(
        *ROW_KEY,
        "source_id",
        "product_id",
        "location_id",
        F.col("currency_id").alias("input_currency_id"),
        F.col("unit_id").alias("input_unit_id"),
        F.col("unit_id").alias("expected_unit_id"),
        F.col("quantity").cast("decimal(18,4)").alias("input_quantity"),
        F.col("flag").alias("upload_on_pr"),
    )
    first = first_per_key(cand, CONFIG_KEY, ROW_KEY)
    return absent_from(first, product_inputs, CONFIG_KEY, null_safe=("location_id",))


def substring_renames(columns: list[str], rules: list[tuple[str, str]]) -> list[str]:
    """New column names: a name containing a rule key (case-insensitive) takes the first such rule's name.

    Raises when two columns would end up with the same name.
    """
    out = []
    for c in columns:
        new = next((name for k, name in rules if k.lower() in c.lower()), c)
        out.append(new)
    dup = sorted({n for n in out if out.count(n) > 1})
    if dup:
        raise ValueError(f"renaming would give duplicate columns: {', '.join(dup)}")
    return out


def number_rule(c, decimal_places: int = 2):
    """(value, original): the text read as a number and rounded, or null with the original text kept."""
    value = F.round(parse_number(c), decimal_places)
    original = F.when(value.isNull() & F.col(c).isNotNull(), F.col(c))
    return value, original


def string_rule(c, trim: bool = True, lowercase: bool = True):
    """A text field formatted by rule; null stays null."""
    v = F.col(c)
    if trim:
        v = ustrip(v)
    if lowercase:
        v = F.lower(v)
    return v
