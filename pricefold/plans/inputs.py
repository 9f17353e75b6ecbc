"""Product-configuration jobs: workbook rows to new products, sources and configs; load outcome counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.ids import assign_ids, assign_ids_in_order, next_id
from pricefold.operators import workbook as WB
from pricefold.plans.prices import quote_statuses
from pricefold.session import as_of, new_table_path
from pricefold.sources.store import write_new
from pricefold.sources.tables import Tables
from pricefold.sources.workbook import read_workbooks, workbook_rows

# Renaming rules for workbook columns, applied in order: (case-insensitive substring, new name).
COLUMN_RULES = [("current_q", "quantity"), ("current_u", "unit_code"), ("current_c", "currency_code"), ("upload", "upload_flag")]


@dataclass
class WorkbookLoad:
    cleaned: DataFrame      # one row per sheet row (copies included)
    new_dimensions: DataFrame
    products: DataFrame     # products after get-or-create
    sources: DataFrame      # sources after get-or-create
    resolved: DataFrame
    configs: DataFrame      # appended configs with new input_id
    statuses: DataFrame     # one status per distinct sheet row


def plan_workbook_load(spark: SparkSession, t: Tables, stage: str | None = None,
                       sheet_rows: DataFrame | None = None, ids_in_order: bool = False) -> WorkbookLoad:
    """The whole workbook load as DataFrames.

    ``sheet_rows`` defaults to the stored sheet-row table; pass rows read from
    workbook files (:func:`pricefold.sources.workbook.read_workbooks`) to load those.
    Without ``stage`` nothing is written. With it, the cleaned rows, the new
    dimension rows and the resolved rows are written there once and read back,
    so the several outputs of a load do not each recompute them. With ``ids_in_order`` new
    configs are numbered by file name and row, so that of two the later row has the higher id.
    """

    def staged(df: DataFrame, name: str) -> DataFrame:
        return write_new(df, f"{stage}/{name}") if stage else df

    stamp = F.lit(as_of(spark)).cast("timestamp_ntz")
    cleaned = staged(WB.clean_rows(t.sheet_rows if sheet_rows is None else sheet_rows), "cleaned_rows")
    rows = cleaned.dropDuplicates(WB.ROW_KEY)
    ok = rows.where(F.col("status") == "ok")
    missing = WB.missing_dimensions(ok, t.products, t.price_sources)
    new_products = assign_ids(missing.where(F.col("kind") == "product"), "new_id", ["name"], next_id(t.products, "product_id"))
    new_sources = assign_ids(missing.where(F.col("kind") == "source"), "new_id", ["name"], next_id(t.price_sources, "source_id"))
    new_products = staged(new_products, "new_products")
    new_sources = staged(new_sources, "new_sources")
    products = t.products.unionByName(
        new_products.select(F.col("new_id").alias("product_id"), "name", stamp.alias("last_update"))
    )
    sources = t.price_sources.unionByName(
        new_sources.select(F.col("new_id").alias("source_id"), "name", stamp.alias("last_update")),
        allowMissingColumns=True,
    )
    resolved = staged(WB.resolve_rows(ok, products, sources, t.locations, t.currencies, t.measure_units), "resolved_rows")
    configs, first_id = WB.new_configs(resolved, t.product_inputs), next_id(t.product_inputs, "input_id")
    if ids_in_order:
        configs = assign_ids_in_order(configs, "input_id", *WB.ROW_KEY, first_id)
    else:
        configs = assign_ids(configs, "input_id", WB.CONFIG_KEY, first_id)
    configs = staged(configs, "new_configs")
    chosen = configs.select(*WB.ROW_KEY, F.lit(True).alias("_new"))
    statuses = (
        rows.select(*WB.ROW_KEY, "status")
        .join(resolved.select(*WB.ROW_KEY, "reason"), WB.ROW_KEY, "left")
        .join(chosen, WB.ROW_KEY, "left")
        .select(
            *WB.ROW_KEY,
            F.when(F.col("status") != "ok", F.col("status"))
            .when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("_new"), "inserted")
            .otherwise("duplicate")
            .alias("status"),
        )
    )
    return WorkbookLoad(cleaned, new_products.unionByName(new_sources), products, sources, resolved, configs, statuses)


def workbook_counts(load: WorkbookLoad) -> DataFrame:
    """Status counts over every sheet row: repeated uploads of a row after the first are duplicates."""
    copies = load.cleaned.groupBy(*WB.ROW_KEY).agg(F.count(F.lit(1)).alias("_n"))
    s = load.statuses.join(copies, WB.ROW_KEY)
    parts = s.select(
        F.explode(
            F.when(
                F.col("status") == "inserted",
                F.array(F.struct(F.lit("inserted").alias("status"), F.lit(1).cast("bigint").alias("rows")),
                        F.struct(F.lit("duplicate").alias("status"), (F.col("_n") - 1).alias("rows"))),
            ).otherwise(F.array(F.struct(F.col("status").alias("status"), F.col("_n").alias("rows"))))
        ).alias("c")
    )
    return parts.groupBy(F.col("c.status").alias("status")).agg(F.sum("c.rows").alias("rows")).where("rows > 0")


def workbook_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The input rows of every stored workbook file, all cells as text, ready for the workbook load."""
    return workbook_rows(Tables(spark, folder).workbook_files, keep=["file_id"])


def clean_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded workbook row trimmed and parsed, with a status (ok, blank_product, bad_quantity)."""
    return WB.clean_rows(Tables(spark, folder).sheet_rows)


def get_or_create_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Product and source names the workbooks need but their tables lack, with their new ids."""
    return plan_workbook_load(spark, Tables(spark, folder)).new_dimensions.select("kind", "name", "new_id")


def sheet_dimension_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of each clean workbook row's product, source, location, currency and unit, or the unknown one.

    A row uploaded twice is resolved once and listed as often as it was uploaded.
    """
    load = plan_workbook_load(spark, Tables(spark, folder), stage=new_table_path(spark, "workbook_plan"))
    uploads = load.cleaned.where("status = 'ok'").select(*WB.ROW_KEY)
    return load.resolved.join(uploads, WB.ROW_KEY).select(
        "file_name", "row_num", "product_id", "source_id", "location_id", "currency_id", "unit_id", "reason"
    )


CONFIG_COLS = ["input_id", "source_id", "product_id", "location_id", "input_currency_id", "input_unit_id",
               "expected_unit_id", "input_quantity", "upload_on_pr"]


def workbook_product_inputs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the workbooks: append new products, sources and configs; write statuses and counts.

    Returns the appended configs.
    """
    return _load_workbooks(spark, Tables(spark, folder), target or new_table_path(spark, "workbook_load"))


def load_workbook_files(spark: SparkSession, folder: str, path: str, target: str | None = None) -> DataFrame:
    """Read every ``.xlsx`` workbook under ``path`` and load it as :func:`workbook_product_inputs` does."""
    rows = read_workbooks(spark, path)
    return _load_workbooks(spark, Tables(spark, folder), target or new_table_path(spark, "workbook_load"), rows)


def load_uploads(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Load the stored workbook files in the order of their upload; write and return what :func:`workbook_product_inputs` does.

    In the row statuses an upload goes by its time, id and file name, since a file may be uploaded again.
    """
    upload = F.concat_ws("/", F.date_format("uploaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lpad(F.col("file_id").cast("string"), 19, "0"), "file_name")
    rows = workbook_rows(t.workbook_files.select(upload.alias("file_name"), "content"), keep=["file_name"])
    return _load_workbooks(spark, t, target, rows, ids_in_order=True)


def _load_workbooks(spark: SparkSession, t: Tables, target: str, sheet_rows: DataFrame | None = None, ids_in_order: bool = False) -> DataFrame:
    load = plan_workbook_load(spark, t, stage=f"{target}/_stage", sheet_rows=sheet_rows, ids_in_order=ids_in_order)
    stamp = F.lit(as_of(spark)).cast("timestamp_ntz")
    write_new(load.new_dimensions.where(F.col("kind") == "product")
              .select(F.col("new_id").alias("product_id"), "name", stamp.alias("last_update")), f"{target}/products_appended")
    write_new(load.new_dimensions.where(F.col("kind") == "source")
              .select(F.col("new_id").alias("source_id"), "name", stamp.alias("last_update")), f"{target}/sources_appended")
    configs = write_new(
        load.configs.select(*CONFIG_COLS, F.lit(None).cast("string").alias("source_url"), stamp.alias("last_update")),
        f"{target}/product_inputs_appended",
    )
    load.statuses = write_new(load.statuses, f"{target}/row_status")
    write_new(workbook_counts(load), f"{target}/outcome_counts")
    return configs.select(*CONFIG_COLS)


def config_audit_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Configs appended by the workbook load with their defaulted flag and audit time."""
    load = plan_workbook_load(spark, Tables(spark, folder), stage=new_table_path(spark, "workbook_plan"))
    return load.configs.select(
        "input_id", "source_id", "product_id", "input_unit_id", "location_id",
        F.coalesce("upload_on_pr", F.lit(False)).alias("upload_on_pr"),
        F.lit(as_of(spark)).cast("timestamp_ntz").alias("last_update"),
    )


def load_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per load (raw prices, workbook) and status, with whether the load inserted anything."""
    t = Tables(spark, folder)
    raw = quote_statuses(t).groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("load"), "status", "rows")
    wb = workbook_counts(plan_workbook_load(spark, t, stage=new_table_path(spark, "workbook_plan"))).select(F.lit("workbook").alias("load"), "status", "rows")
    both = raw.unionByName(wb)
    inserted = both.groupBy("load").agg(
        F.max(F.when(F.col("status") == "inserted", F.col("rows") > 0).otherwise(False)).alias("succeeded")
    )
    return both.join(inserted, "load").select("load", "status", F.col("rows").cast("bigint").alias("rows"), "succeeded")


def column_substring_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows with columns renamed by case-insensitive substring rules."""
    rows = Tables(spark, folder).sheet_rows
    return rows.toDF(*WB.substring_renames(rows.columns, COLUMN_RULES))


def rule_number_format(spark: SparkSession, folder: str, field: str = "current_quantity", decimal_places: int = 2) -> DataFrame:
    """A numeric formatting rule applied to one workbook field; unreadable text kept as ``original``."""
    rows = Tables(spark, folder).sheet_rows
    value, original = WB.number_rule(field, decimal_places)
    return rows.select("file_name", "row_num", value.alias("value"), original.alias("original"))


def rule_string_format(spark: SparkSession, folder: str, field: str = "product") -> DataFrame:
    """A text formatting rule (trim, lower-case) applied to one workbook field."""
    rows = Tables(spark, folder).sheet_rows
    return rows.select("file_name", "row_num", WB.string_rule(field).alias("value"))
