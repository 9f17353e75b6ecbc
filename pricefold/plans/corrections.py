"""Changes to stored prices: replay the administrators' log, then correct the standardized prices it left behind."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.operators.edits import apply_edits, judge_edits
from pricefold.operators.quality import TABLE_RULES
from pricefold.plans.prices import standard_candidates
from pricefold.session import as_of, new_table_path
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables

# Where a table's column has another name in the log of changes.
LOG_NAMES = {"price_value": "price", "price_usd": "price", "source_date": "price_date", "last_update": "edited_at"}
# What a created or edited row must hold.
REQUIRED = {
    "raw_prices": ["source_id", "price_date", "product_config_id", "price_value"],
    "standard_prices": ["source_id", "source_date", "product_id"],
}
# Columns of a standardized price that follow from its raw price and configuration.
DERIVED = ["source_id", "product_id", "location_id", "quantity", "unit_id", "price_usd", "source_date"]


@dataclass
class EditedPrices:
    raw: DataFrame
    standard: DataFrame
    refused: DataFrame  # edit_id and the reason


def _judged(t: Tables, edits: DataFrame, table: str) -> DataFrame:
    """The table's changes under its own column names, each with the reason why it is refused or null."""
    rules, stored = TABLE_RULES[table], t[table]
    rows = edits.select("edit_id", "edited_at", "action", *[F.col(LOG_NAMES.get(c, c)).alias(c) for c in stored.columns])
    checks = [F.when(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED[table]]
    for column, (parent, parent_id) in rules["refs"].items():
        if column == "raw_data_id":  # a lost raw price is no fault of the change; the reference is emptied later
            continue
        known = t[parent].select(F.col(parent_id).alias(f"_{column}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
        checks.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), f"unknown_{column}"))
    known_action = F.coalesce(F.col("action").isin("create", "edit", "delete"), F.lit(False))
    refused = F.when(~known_action, "unknown_action").when(
        F.col("action") != "delete", F.coalesce(*checks)
    )
    rows = rows.select("edit_id", "edited_at", "action", *stored.columns, refused.alias("refused"))
    return judge_edits(rows, stored, rules["id"])


def edit_raw_prices(t: Tables, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The log of changes, its judged changes of raw prices, and the raw prices after them, written under ``target``."""
    log = t.price_edits
    edits = write_new(_judged(t, log.where("raw_id is not null and std_id is null"), "raw_prices"), f"{target}/raw_edits")
    return log, edits, write_new(apply_edits(t.raw_prices, edits, "raw_id"), f"{target}/raw_prices")


def edit_prices(t: Tables, target: str) -> EditedPrices:
    """Replay the logged changes on both price tables; write the tables and the refused changes under ``target``."""
    log, raw_edits, raw = edit_raw_prices(t, target)
    of_raw, of_standard = F.col("raw_id").isNotNull(), F.col("std_id").isNotNull()
    std_edits = write_new(_judged(t, log.where(of_standard & ~of_raw), "standard_prices"), f"{target}/standard_edits")
    aimless = log.where(of_raw == of_standard).select("edit_id", F.lit("not_one_row").alias("refused"))
    refused = reduce(DataFrame.unionByName, [e.select("edit_id", "refused").where("refused is not null")
                                             for e in (raw_edits, std_edits, aimless)])
    refused = write_new(refused, f"{target}/refused_edits")
    standard = apply_edits(t.standard_prices, std_edits, "std_id")
    # Rows without a raw price get keys of their own, so that they do not all meet in one task.
    link = F.coalesce("raw_data_id", -F.col("std_id"))
    known = raw.select(F.col("raw_id").alias("_raw_id"))
    linked = standard.withColumn("_link", link).join(known, F.col("_link") == F.col("_raw_id"), "left")
    linked = linked.withColumn("raw_data_id", F.when(F.col("_raw_id").isNotNull(), F.col("raw_data_id")))
    return EditedPrices(raw, write_new(linked.select(*standard.columns), f"{target}/standard_prices"), refused)


def _listed(df: DataFrame, table: str, date: str, price: str) -> DataFrame:
    """The table's rows in a common form, flagged where another row has the same unique key."""
    rules = TABLE_RULES[table]
    (unique,) = rules["unique"].values()
    raw_data_id = "raw_data_id" if "raw_data_id" in df.columns else F.lit(None).cast("bigint").alias("raw_data_id")
    return df.select(
        F.lit(table).alias("table_name"), F.col(rules["id"]).alias("row_id"), "source_id", F.col(date).alias("price_date"),
        F.col(price).alias("price"), raw_data_id,
        (F.count(F.lit(1)).over(Window.partitionBy(*unique)) > 1).alias("conflict"),
    )


def stored_price_edits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every raw and standardized price after the logged changes, flagged where two rows share a unique key.

    Writes both edited tables and the refused changes with their reasons under ``target``.
    """
    edited = edit_prices(Tables(spark, folder), target or new_table_path(spark, "price_edits"))
    return _listed(edited.raw, "raw_prices", "price_date", "price_value").unionByName(
        _listed(edited.standard, "standard_prices", "source_date", "price_usd")
    )


def correct_standard_prices(spark: SparkSession, t: Tables, raw: DataFrame, standard: DataFrame, target: str) -> DataFrame:
    """Standardized prices that disagree with their raw price and configuration, with the right values.

    Writes the corrections and the corrected table under ``target``.
    """
    right = standard_candidates(spark, t, raw=raw).select("raw_data_id", *[F.col(c).alias(f"_{c}") for c in DERIVED])
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in DERIVED])
    compared = standard.where("raw_data_id is not null").join(right, "raw_data_id").select(
        "std_id", "raw_data_id", *[F.col(f"_{c}").alias(c) for c in DERIVED], F.array_compact(differs).alias("changed")
    )
    wrong = write_new(compared.where(F.size("changed") > 0), f"{target}/corrections")
    fixed = wrong.drop("changed").withColumn("last_update", F.lit(as_of(spark)).cast("timestamp_ntz"))
    right_already = standard.join(wrong.select("std_id"), "std_id", "left_anti")
    write_new(right_already.unionByName(fixed), f"{target}/standard_prices")
    return wrong.drop("raw_data_id")


def standard_price_corrections(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """After the logged changes, the standardized prices to correct: their right values and what changed."""
    t = Tables(spark, folder)
    target = target or new_table_path(spark, "corrections")
    edited = edit_prices(t, f"{target}/edited")
    return correct_standard_prices(spark, t, edited.raw, edited.standard, target)
