"""Remark jobs: prompts per distinct remark, model calls, reply validation, per-commodity units and a check of configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.text import key
from pricefold.functions.units import lookup_units, unit_catalog
from pricefold.operators import remarks as R
from pricefold.session import new_table_path
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables


def remark_prompts(spark: SparkSession, folder: str, template: str = R.PROMPT_TEMPLATE, schema: dict = R.RESPONSE_SCHEMA) -> DataFrame:
    """The model prompt for each distinct remark text, with the number of rows carrying it."""
    return R.distinct_prompts(Tables(spark, folder).remarks, template, schema)


def _validated(t: Tables) -> DataFrame:
    return R.validate_replies(t.remarks.select("remark_id", "reply"))


def reply_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded reply checked against the response shape, with its default units when valid."""
    v = _validated(Tables(spark, folder))
    return v.select(
        "remark_id", "valid", "error",
        F.col("parsed.default.weight").alias("default_weight"), F.col("parsed.default.price").alias("default_price"),
    )


def commodity_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per remark and commodity, the weight and price units with the default as fallback."""
    return R.commodity_units(_validated(Tables(spark, folder)))


def model_replies(spark: SparkSession, remarks: DataFrame, model: R.Model, target: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Every remark with the reply to its prompt; the model is called once per distinct prompt.

    The replies are written once and read back, so a retried task never calls
    the model again for work that is already stored.
    """
    prompts = R.distinct_prompts(remarks)
    replies = write_new(R.call_model(prompts, model, partitions), target or new_table_path(spark, "model_replies"))
    return remarks.select("remark_id", "remarks").join(
        replies.select(F.col("remark_text").alias("remarks"), "prompt", F.col("reply").alias("model_reply"),
                       F.col("error").alias("call_error")),
        "remarks",
    )


def remark_model_calls(spark: SparkSession, folder: str, model: R.Model, target: str | None = None) -> DataFrame:
    """Model replies for every remark row, one call per distinct prompt."""
    return model_replies(spark, Tables(spark, folder).remarks, model, target)


def remark_unit_extraction(spark: SparkSession, folder: str, model: R.Model, target: str | None = None) -> DataFrame:
    """Prompts, model calls, validation and default fallback: the units each commodity is quoted in."""
    replies = model_replies(spark, Tables(spark, folder).remarks, model, target)
    validated = R.validate_replies(replies, reply_col="model_reply")
    return R.commodity_units(validated)


def _latest_replies(t: Tables) -> DataFrame:
    """Each source's last valid reply, by the source's key: the latest noted day, then the largest id."""
    valid = R.validate_replies(t.remarks.select("remark_id", "source", "noted_on", "reply")).where("valid")
    latest = F.max_by(F.struct("remark_id", "parsed"), F.struct("noted_on", "remark_id", "reply"))
    return valid.groupBy(key("source").alias("source_key")).agg(latest.alias("_last")).select("source_key", "_last.*")


def configured_unit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each configuration's unit, quantity and currency against what its source's latest remark states.

    A wrong unit or currency converts every price of the configuration wrongly, so ``differs`` is worth
    a look before the next load. 1000 kg agrees with a tonne. Configurations of sources without a valid remark
    are ``unknown``.
    """
    t = Tables(spark, folder)
    named = (
        t.product_inputs.select("input_id", "source_id", "product_id", "input_currency_id", "input_unit_id", "input_quantity")
        .join(t.price_sources.select("source_id", key("name").alias("source_key")), "source_id", "left")
        .join(t.products.select("product_id", key("name").alias("_product")), "product_id", "left")
        .join(t.currencies.select(F.col("currency_id").alias("input_currency_id"), key("code").alias("_currency")), "input_currency_id", "left")
        .join(t.measure_units.select(F.col("unit_id").alias("input_unit_id"), F.col("code").alias("_unit")), "input_unit_id", "left")
        .join(_latest_replies(t), "source_key", "left")
    )
    stated = R.stated_units(F.col("parsed"), F.col("_product"))
    rows = named.withColumn("_stated", stated).select("*", F.col("_stated.weight").alias("stated_unit"), F.col("_stated.price").alias("stated_currency"))
    catalog = unit_catalog(spark)
    rows = lookup_units(lookup_units(rows, "_unit", catalog, "_own_"), "stated_unit", catalog, "_their_")
    codes = t.currencies.where(F.col("code").isNotNull()).select(key("code").alias("_code")).distinct()
    rows = rows.join(codes, key("stated_currency") == F.col("_code"), "left")

    known = F.col("_own_factor").isNotNull() & F.col("_their_factor").isNotNull()
    ratio = F.when(
        known & (key("_own_base_unit") == key("_their_base_unit")),
        F.col("input_quantity").cast("double") / F.col("_own_factor") * F.col("_their_factor"),
    )
    return rows.withColumn("unit_ratio", ratio).select(
        "input_id", "remark_id", "stated_unit", "stated_currency", "unit_ratio",
        F.when(~known, "unknown").when(F.abs(F.col("unit_ratio") - 1) <= 0.001, "agrees").otherwise("differs").alias("unit_status"),
        F.when(F.col("_code").isNull(), "unknown").when(F.col("_code") == F.col("_currency"), "agrees").otherwise("differs").alias("currency_status"),
    )
