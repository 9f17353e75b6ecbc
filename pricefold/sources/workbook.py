"""Uploaded ``.xlsx`` workbooks to sheet rows, as a Spark job.

Each task opens its workbooks with ``zipfile`` and ``xml.etree`` and emits one row for
each non-blank row below the header of the first sheet, all cells as text, with the
sheet row number (the header is row 1). Columns are bound by header name.
"""

from __future__ import annotations

import io
import re
import zipfile
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.session import ship_code_with_tasks
from pricefold.sources.arrow import arrow_type

ship_code_with_tasks()

_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Workbook header -> sheet-row column.
WORKBOOK_COLUMNS = {
    "Product": "product",
    "Location": "location",
    "Source": "source",
    "Current Currency": "current_currency",
    "Current Unit": "current_unit",
    "Current Quantity": "current_quantity",
    "Upload on PR": "upload_on_pr",
}


FIELDS = list(WORKBOOK_COLUMNS.values())


def _column_index(ref: str) -> int:
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(node) -> str:
    """The text of a string item: its own and that of its formatted runs, without reading aids."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in node.findall(path))


def _plain_number(text: str) -> str:
    """A number without exponent and trailing zeros: ``1E3`` gives 1000, ``0.50`` gives 0.5."""
    try:
        plain = f"{Decimal(text):f}"
    except InvalidOperation:
        return text
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _cell_text(cell, shared: list[str]) -> str | None:
    """A cell as text; null when it is empty or holds an error."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find("{*}is")
        return (_text(node) if node is not None else "") or None
    value = cell.findtext("{*}v")
    if not value or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)] or None
    if kind == "b":
        return "TRUE" if value.strip() in ("1", "true") else "FALSE"
    return _plain_number(value) if kind == "n" else value


def first_sheet_rows(data: bytes) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, text by column) for every row of the workbook's first sheet.

    A row or cell that states no position follows the one before it.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        first = ET.fromstring(z.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
        parts = {}
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
            target = rel.get("Target")
            path = target[1:] if target.startswith("/") else f"xl/{target}"
            parts[rel.get("Id")] = parts[rel.get("Type", "").rsplit("/", 1)[-1]] = path
        shared = []
        if "sharedStrings" in parts:
            shared = [_text(item) for item in ET.fromstring(z.read(parts["sharedStrings"])).findall("{*}si")]
        sheet = ET.fromstring(z.read(parts[first.get(_REL)]))
    out, number = [], 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        number = int(row.get("r", number + 1))
        cells, column = {}, -1
        for cell in row.iterfind("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            text = _cell_text(cell, shared)
            if text is not None:
                cells[column] = text
        out.append((number, cells))
    return out


def input_rows(data: bytes) -> list[tuple]:
    """(row number, the configured columns) of each non-blank row below the header.

    A file that is no readable workbook gives one row with number 0 and nulls.
    """
    try:
        rows = first_sheet_rows(data)
    except Exception:  # whatever is wrong with one uploaded file must not stop the others
        return [(0, *[None] * len(FIELDS))]
    header = next((cells for number, cells in rows if number == 1), {})
    position = {text: column for column, text in reversed(header.items())}
    found = [(number, *[cells.get(position.get(h)) for h in WORKBOOK_COLUMNS]) for number, cells in rows if number > 1]
    return [row for row in found if any(value is not None for value in row[1:])]


def workbook_rows(files: DataFrame, keep: list[str]) -> DataFrame:
    """The input rows of every workbook in ``content``, with the ``keep`` columns of its file."""
    src = files.select(*keep, "content")
    schema = T.StructType(
        src.schema.fields[:-1] + [T.StructField("row_num", T.LongType())] + [T.StructField(c, T.StringType()) for c in FIELDS]
    )
    out_schema = pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                kept = [batch.column(name)[i].as_py() for name in keep]
                rows = [(*kept, *row) for row in input_rows(batch.column("content")[i].as_py())]
                columns = zip(*rows) if rows else [[] for _ in out_schema]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out_schema)], schema=out_schema)

    return src.mapInArrow(run, schema)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx", base: str | None = None) -> DataFrame:
    """Sheet rows of every workbook under ``path``; ``file_name`` is relative to ``base`` (default ``path``)."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    )
    prefix = (base or path).rstrip("/") + "/"
    inside = F.substring_index("path", prefix, -1)
    name = F.when(F.contains("path", F.lit(prefix)), inside).otherwise(F.substring_index("path", "/", -1))
    return workbook_rows(files.withColumn("file_name", name), keep=["file_name"])
