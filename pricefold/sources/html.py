"""HTML pages to table rows and select options, as Arrow-batched Spark jobs.

Spark's ``xpath`` needs well-formed XML, which scraped pages are not, so the
pages are parsed inside ``mapInArrow`` tasks. A small tree walker applies the
HTML rules for tables that matter here: omitted ``</td>``, ``</th>`` and
``</tr>`` close as a browser closes them, cells outside a row open one, and a
table inside a cell is nested while a table start outside a cell ends the open
table. Plain markup is split into tags by one regular expression; for a page with
anything else the standard library's ``html.parser`` reads the markup. Pages are parsed
where their file split is read, so ``spark.sql.files.maxPartitionBytes`` sets how
many tasks share the work. A file with a single row group cannot be split; for
such small landing tables the session setting ``pricefold.parseTasks`` deals the
pages to that many tasks first.

Each task emits one row per table element, with its rows as
``array<array<string>>``. Everything after that (header detection, binding
cells to headers, finding the day column) is done with built-in array
expressions on that row, so no shuffle is needed between a page and its
quotes.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.session import PARSE_TASKS_KEY, ship_code_with_tasks
from pricefold.sources.arrow import arrow_type, byte_slices

ship_code_with_tasks()

_SECTION_TAGS = {"tbody", "thead", "tfoot"}
_SKIP_TEXT = {"script", "style", "template"}


class _Walker(HTMLParser):
    """Collects every table (document order), every row under it and every cell under each row.

    Rows and cells of nested tables also count for the enclosing table and row,
    as a recursive element search would find them.
    """

    def __init__(self, want_tables: bool = True, select_name: str | None = None):
        super().__init__(convert_charrefs=True)
        self.want_tables = want_tables
        self.tables: list[list[list[list[str]]]] = []  # table -> rows -> cells -> text nodes
        self.stack: list[tuple[str, object]] = []  # open table/tr/td/th with their objects
        self.select_name = select_name
        self.options: list[tuple[str | None, list[str]]] = []
        self._select_state = 0  # 0 before the select, 1 inside it, 2 after it
        self._option: list | None = None
        self._skip = 0
        self._text: list[str] = []  # pieces of the text node being read

    # --- table structure -------------------------------------------------
    def _innermost_table(self) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == "table":
                return i
        return -1

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _close(self, *tags: str) -> None:
        """End the innermost open element of these tags, if it is inside the innermost table."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                self._pop_to(i)
                return
            if self.stack[i][0] == "table":
                return

    def _close_cell(self) -> None:
        self._close("td", "th")

    def _close_row(self) -> None:
        self._close("tr")

    def _open_row(self) -> None:
        row: list[list[str]] = []
        for name, obj in self.stack:
            if name == "table":
                obj.append(row)
        self.stack.append(("tr", row))

    def _open_cell(self, tag: str) -> None:
        cell: list[str] = []
        for name, obj in self.stack:
            if name == "tr":
                obj.append(cell)
        self.stack.append((tag, cell))

    def handle_startendtag(self, tag, attrs):
        # A closing slash means nothing on an element that can have content.
        if tag in _SKIP_TEXT:
            self._end_text()
        else:
            self.handle_starttag(tag, attrs)

    def handle_starttag(self, tag, attrs):
        self._end_text()
        if tag in _SKIP_TEXT:
            self._skip += 1
        if self.select_name is not None:
            self._select_start(tag, attrs)
        if not self.want_tables:
            return
        top = self.stack[-1][0] if self.stack else None
        if tag == "table":
            if top in ("table", "tr"):
                self._pop_to(self._innermost_table())
            table: list = []
            self.tables.append(table)
            self.stack.append(("table", table))
        elif tag == "tr":
            if self._innermost_table() < 0:
                return
            self._close_cell()
            self._close_row()
            self._open_row()
        elif tag in ("td", "th"):
            if self._innermost_table() < 0:
                return
            self._close_cell()
            if self.stack[-1][0] == "table":
                self._open_row()
            self._open_cell(tag)
        elif tag in _SECTION_TAGS:
            if self._innermost_table() >= 0:
                self._close_cell()
                self._close_row()

    def handle_endtag(self, tag):
        self._end_text()
        if tag in _SKIP_TEXT and self._skip:
            self._skip -= 1
        if self.select_name is not None:
            self._select_end(tag)
        if not self.want_tables:
            return
        if tag == "table":
            t = self._innermost_table()
            if t >= 0:
                self._pop_to(t)
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_cell()
            self._close_row()
        elif tag in _SECTION_TAGS:
            if self._innermost_table() >= 0:
                self._close_cell()
                self._close_row()

    def handle_comment(self, data):
        self._end_text()

    def handle_data(self, data):
        self._text.append(data)

    def _end_text(self):
        """Take the text node up to the markup that ends it; a stray ``<`` arrives in pieces of its own."""
        if not self._text:
            return
        data = "".join(self._text)
        self._text.clear()
        if self._skip or not data:
            return
        if self._option is not None:
            self._option[1].append(data)
        if not self.want_tables:
            return
        text = data.strip()
        if not text:
            return
        for name, obj in self.stack:
            if name in ("td", "th"):
                obj.append(text)

    # --- select options ---------------------------------------------------
    def _select_start(self, tag, attrs):
        if tag == "select" and self._select_state == 0:
            if dict(attrs).get("name") == self.select_name:
                self._select_state = 1
        elif tag == "option" and self._select_state == 1:
            self._end_option()
            self._option = [dict(attrs).get("value"), []]

    def _select_end(self, tag):
        if self._select_state != 1:
            return
        if tag == "option":
            self._end_option()
        elif tag == "select":
            self._end_option()
            self._select_state = 2

    def _end_option(self):
        if self._option is not None:
            self.options.append((self._option[0], self._option[1]))
            self._option = None

    def finish(self):
        self.close()
        self._end_text()
        if self._select_state == 1:
            self._end_option()


# An empty comment written short; a browser ends it at once, a parser may run on to the next "-->".
_SHORT_COMMENT = re.compile(r"<!--+>")

# Markup that can be read in one way only: tags whose attributes are all quoted, and comments without "--" inside.
_PLAIN_MARKUP = re.compile(
    r"""<(?:(/)?([a-zA-Z][a-zA-Z0-9]*)(?(1)|(?:[ \t\r\n\f]+[a-zA-Z-]+="[^"<>]*")*)[ \t\r\n\f]*|!--[^-]*(?:-[^-]+)*--)>"""
)
# What looks like a tag inside these is text.
_TEXT_ONLY = _SKIP_TEXT - {"template"} | {"title"}
_OTHER_RULES = {"textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext", "svg", "math"}


def _plain_pieces(html: str) -> list[str | None] | None:
    """Text, slash, tag name, text, slash, tag name, ..., text of a page in plain markup; null for any other page."""
    pieces = _PLAIN_MARKUP.split(html)
    names = [name and name.lower() for name in pieces[2::3]]
    if any("<" in text for text in pieces[::3]) or not _OTHER_RULES.isdisjoint(names):
        return None
    if not _TEXT_ONLY.isdisjoint(names):
        ends = pieces[1::3]
        for i, name in enumerate(names):
            if name in _TEXT_ONLY and not ends[i] and (names[i + 1 : i + 2] != [name] or not ends[i + 1]):
                return None
    pieces[2::3] = names
    return pieces


def _walk(w: _Walker, html: str) -> None:
    html = _SHORT_COMMENT.sub("<!---->", html)
    pieces = _plain_pieces(html) if w.select_name is None else None
    if pieces is None:
        w.feed(html)
        w.finish()
        return
    for text, end, name in zip(pieces[::3], pieces[1::3], pieces[2::3]):
        if text:
            w.handle_data(unescape(text))
        if name is None:
            w.handle_comment("")
        elif end:
            w.handle_endtag(name)
        else:
            w.handle_starttag(name, [])
    # Text after the last tag is in no cell that a later tag could end.
    w.handle_data(unescape(pieces[-1]))
    w.finish()


def parse_tables(html: str | None) -> list[list[list[str]]]:
    """All tables of one page: rows of cell texts (text nodes stripped, joined by one space)."""
    if not html:
        return []
    w = _Walker()
    _walk(w, html)
    return [[[" ".join(cell) for cell in row] for row in table] for table in w.tables]


def parse_select_options(html: str | None, select_name: str) -> list[tuple[str | None, str]]:
    """(value, stripped text) of each option of the first select with that name."""
    if not html:
        return []
    w = _Walker(want_tables=False, select_name=select_name)
    _walk(w, html)
    return [(value, "".join(parts).strip()) for value, parts in w.options]


TABLE_ROWS = T.ArrayType(T.ArrayType(T.StringType()))


def _dealt(pages: DataFrame) -> DataFrame:
    tasks = pages.sparkSession.conf.get(PARSE_TASKS_KEY, None)
    return pages.repartition(int(tasks)) if tasks else pages


def page_tables(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per table element of each page: ``keep`` columns, ``table_idx`` and ``rows``.

    ``rows`` is ``array<array<string>>`` in document order. Only ``keep`` and the
    html column are sent to Python (select before the opaque step).
    """
    keep = list(keep or [c for c in pages.columns if c != html_col])
    src = _dealt(pages.select(*keep, html_col))
    schema = T.StructType(
        [f for f in src.schema.fields if f.name != html_col]
        + [T.StructField("table_idx", T.IntegerType()), T.StructField("rows", TABLE_ROWS)]
    )
    arrow_schema = pa.schema(
        [pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields]
    )

    def run(batches):
        for batch in byte_slices(batches, html_col):  # a page's tables take many times its own memory
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            htmls = cols.pop(html_col)
            out = {name: [] for name in arrow_schema.names}
            for i, html in enumerate(htmls):
                for t_idx, rows in enumerate(parse_tables(html)):
                    for name in keep:
                        out[name].append(cols[name][i])
                    out["table_idx"].append(t_idx)
                    out["rows"].append(rows)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return src.mapInArrow(run, schema)


def select_options(pages: DataFrame, select_name: str, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per option of each page's first select named ``select_name``: ``pos``, ``value``, ``text``."""
    keep = list(keep or ["page_id"])
    src = _dealt(pages.select(*keep, html_col))
    schema = T.StructType(
        [f for f in src.schema.fields if f.name != html_col]
        + [
            T.StructField("pos", T.IntegerType()),
            T.StructField("value", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    )
    arrow_schema = pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        for batch in byte_slices(batches, html_col):
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            htmls = cols.pop(html_col)
            out = {name: [] for name in arrow_schema.names}
            for i, html in enumerate(htmls):
                for pos, (value, text) in enumerate(parse_select_options(html, select_name)):
                    for name in keep:
                        out[name].append(cols[name][i])
                    out["pos"].append(pos)
                    out["value"].append(value)
                    out["text"].append(text)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return src.mapInArrow(run, schema)


def table_cells(tables: DataFrame) -> DataFrame:
    """Long form of ``page_tables``: one row per (table, row) with its ``cells``."""
    keep = [c for c in tables.columns if c != "rows"]
    return tables.select(*keep, F.posexplode("rows").alias("row_idx", "cells"))
