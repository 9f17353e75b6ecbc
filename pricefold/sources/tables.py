"""Stored tables: names, declared schemas and a folder-backed loader.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads use the declared schema, so column pruning and filter pushdown reach
the Parquet scan and an empty table still has its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _B, _I, _F = (
    T.LongType(),
    T.StringType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.IntegerType(),
    T.DoubleType(),
)
DEC = T.DecimalType(18, 4)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("product_id", _L), ("name", _S), ("last_update", _TS)),
    "locations": _schema(("location_id", _L), ("name", _S), ("region", _S), ("last_update", _TS)),
    "measure_units": _schema(("unit_id", _L), ("code", _S), ("description", _S), ("last_update", _TS)),
    "currencies": _schema(
        ("currency_id", _L), ("code", _S), ("name", _S), ("need_to_scrape", _B), ("last_update", _TS)
    ),
    "price_sources": _schema(
        ("source_id", _L), ("name", _S), ("base_url", _S), ("start_date", _TS), ("end_date", _TS), ("last_update", _TS)
    ),
    "product_inputs": _schema(
        ("input_id", _L),
        ("source_id", _L),
        ("source_url", _S),
        ("product_id", _L),
        ("upload_on_pr", _B),
        ("input_currency_id", _L),
        ("input_unit_id", _L),
        ("expected_unit_id", _L),
        ("input_quantity", DEC),
        ("location_id", _L),
        ("last_update", _TS),
    ),
    "price_pages": _schema(
        ("page_id", _L),
        ("source", _S),
        ("page_date", _D),
        ("url", _S),
        ("fetched_at", _TS),
        ("status", _I),
        ("attempts", _I),
        ("error", _S),
        ("html", _S),
    ),
    "raw_prices": _schema(
        ("raw_id", _L),
        ("source_id", _L),
        ("product_config_id", _L),
        ("price_date", _D),
        ("price_value", DEC),
        ("product_category", _S),
        ("last_update", _TS),
    ),
    "standard_prices": _schema(
        ("std_id", _L),
        ("source_id", _L),
        ("product_id", _L),
        ("location_id", _L),
        ("quantity", DEC),
        ("unit_id", _L),
        ("price_usd", DEC),
        ("source_date", _D),
        ("raw_data_id", _L),
        ("last_update", _TS),
    ),
    "fx_pages": _schema(
        ("page_id", _L),
        ("from_code", _S),
        ("to_code", _S),
        ("period_start", _D),
        ("period_end", _D),
        ("url", _S),
        ("fetched_at", _TS),
        ("html", _S),
    ),
    "sheet_rows": _schema(
        ("file_name", _S),
        ("row_num", _L),
        ("product", _S),
        ("location", _S),
        ("source", _S),
        ("current_currency", _S),
        ("current_unit", _S),
        ("current_quantity", _S),
        ("upload_on_pr", _S),
    ),
    "remarks": _schema(("remark_id", _L), ("source", _S), ("noted_on", _D), ("remarks", _S), ("reply", _S)),
    "workbook_files": _schema(("file_id", _L), ("file_name", _S), ("uploaded_at", _TS), ("content", T.BinaryType())),
    "price_edits": _schema(
        ("edit_id", _L),
        ("edited_at", _TS),
        ("action", _S),
        ("raw_id", _L),
        ("std_id", _L),
        ("source_id", _L),
        ("product_config_id", _L),
        ("product_id", _L),
        ("location_id", _L),
        ("unit_id", _L),
        ("quantity", DEC),
        ("price", DEC),
        ("product_category", _S),
        ("price_date", _D),
        ("raw_data_id", _L),
    ),
    "exchange_rates": _schema(
        ("rate_date", _D),
        ("from_currency_id", _L),
        ("to_currency_id", _L),
        ("average_rate", _F),
        ("min_rate", _F),
        ("max_rate", _F),
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, path).raw_prices``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same folder with ``frames`` in place of the stored tables of these names."""
        out = Tables(self.spark, self.folder)
        out._cache = self._cache | frames
        return out

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
