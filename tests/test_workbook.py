"""Workbook reading as an exact round trip: sheet rows written to .xlsx files by the test read back unchanged."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from pricefold.sources.workbook import WORKBOOK_COLUMNS, read_workbooks

HEADERS = list(WORKBOOK_COLUMNS)
FIELDS = list(WORKBOOK_COLUMNS.values())


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, rows: list[tuple[int, list]]) -> None:
    """A minimal workbook with inline-string cells; None cells are left out."""
    def cell(ref, v):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'

    body = []
    for num, values in rows:
        cells = "".join(cell(f"{col_letter(i)}{num}", v) for i, v in enumerate(values) if v is not None)
        body.append(f'<row r="{num}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')


def test_sheet_rows_round_trip(spark, root, scratch):
    local = scratch.removeprefix("file:")
    rows = pq.read_table(f"{root}/sf0.01/sheet_rows.parquet").to_pylist()
    distinct = {(r["file_name"], r["row_num"]): r for r in rows}
    by_file: dict[str, list] = {}
    for (name, num), r in sorted(distinct.items()):
        by_file.setdefault(name, []).append((num, [r[f] for f in FIELDS]))
    for name, file_rows in by_file.items():
        os.makedirs(os.path.dirname(f"{local}/{name}"), exist_ok=True)
        write_xlsx(f"{local}/{name}", [(1, HEADERS)] + file_rows)
    got = {
        (r.file_name, r.row_num): tuple(r[f] for f in FIELDS)
        for r in read_workbooks(spark, local).collect()
    }
    # Empty cells come back as null, and rows of nothing else are left out.
    expected = {k: tuple(v[f] or None for f in FIELDS) for k, v in distinct.items()}
    assert got == {k: v for k, v in expected.items() if any(v)}

    # Loading the files gives the configs that loading the stored rows gives.
    from pricefold.plans.inputs import load_workbook_files, workbook_product_inputs

    key = ("source_id", "product_id", "input_unit_id", "location_id", "input_currency_id", "input_quantity")
    from_files = {tuple(r[k] for k in key) for r in load_workbook_files(spark, f"{root}/sf0.01", local,
                                                                        target=f"{scratch}/a").collect()}
    from_rows = {tuple(r[k] for k in key) for r in workbook_product_inputs(spark, f"{root}/sf0.01",
                                                                           target=f"{scratch}/b").collect()}
    assert from_files == from_rows and from_rows


def test_odd_cells_and_broken_files(tmp_path):
    """Positions left out, numbers, flags, errors, formulas and blank rows, in a workbook made up for the test."""
    from pricefold.sources.workbook import input_rows

    path = str(tmp_path / "odd.xlsx")
    write_xlsx(path, [])
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

    def inline(text):
        return f'<c t="inlineStr"><is><t>{text}</t></is></c>'

    sheet = (
        f"<worksheet {ns}><sheetData><row>{inline('Current Quantity')}{inline('Extra')}{inline('Product')}{inline('Upload on PR')}</row>"
        f"<row><c><v>1E3</v></c>{inline('x')}{inline(' Tin ')}<c t='b'><v>1</v></c></row>"
        f"<row><c/>{inline('only the extra column')}</row>"
        "<row r='7'><c r='C7' t='str'><f>A1</f><v>Zinc</v></c><c t='e'><v>#N/A</v></c></row>"
        "<row><c><v>0.50</v></c></row></sheetData></worksheet>"
    )
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n) for n in z.namelist()} | {"xl/worksheets/sheet1.xml": sheet.encode()}
    with zipfile.ZipFile(path, "w") as z:
        for name, data in parts.items():
            z.writestr(name, data)
    with open(path, "rb") as f:
        data = f.read()
    got = [(row[0], {c: v for c, v in zip(FIELDS, row[1:]) if v is not None}) for row in input_rows(data)]
    assert got == [
        (2, {"product": " Tin ", "current_quantity": "1000", "upload_on_pr": "TRUE"}),
        (7, {"product": "Zinc"}),
        (8, {"current_quantity": "0.5"}),
    ]
    assert input_rows(data[: len(data) // 2]) == [(0, *[None] * 7)]
