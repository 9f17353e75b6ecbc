"""Quote tables: from parsed page tables to target-day commodity prices.

Input is the per-table frame of :func:`pricefold.sources.html.page_tables`
(one row per table element with ``rows: array<array<string>>``). Header
detection, blank and over-wide row rules, day-column recognition and the
target column are computed with higher-order array functions on that row, so
the whole chain is narrow: no shuffle between a page and its quotes.

Copies of a landed page (rows sharing ``page_id``) give identical tables, so they are
dropped before their pages are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.functions.text import parse_price, ustrip, written_range

# Headers that identify a daily quote table, as configured for the price source.
REQUIRED_HEADERS = ("Commodity", "Sectors")
# Columns kept by the wide union of a page's quote tables.
WIDE_HEADERS = ("Commodity", "Sectors", "Change")
# Days per month in a leap year, so a 02-29 header is a valid day.
_LEAP_MONTH_DAYS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _lower_list(values) -> Column:
    return F.array(*[F.lit(v.lower()) for v in values])


def header_month_day(h: Column, required=REQUIRED_HEADERS) -> Column:
    """``struct(month, day)`` when a header names a calendar day (MM-dd or M-d), else null.

    Headers that are a case-insensitive substring of a required header are
    skipped; '%', '(' and ')' are removed first.
    """
    req = _lower_list(required)
    skipped = F.exists(req, lambda r: F.contains(r, F.lower(h)))
    cleaned = ustrip(F.regexp_replace(h, r"[%()]", ""))
    pattern = r"^(\d{1,2})-(\d{1,2})$"
    ok = cleaned.rlike(pattern)
    month = F.regexp_extract(cleaned, pattern, 1).try_cast("int")
    day = F.regexp_extract(cleaned, pattern, 2).try_cast("int")
    month_days = F.array(*[F.lit(d) for d in _LEAP_MONTH_DAYS])
    valid = (
        ok
        & ~skipped
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.get(month_days, month - 1))
    )
    return F.when(valid, F.struct(month.alias("month"), day.alias("day")))


def quote_tables(
    tables: DataFrame,
    required=REQUIRED_HEADERS,
    consider_empty_rows: bool = False,
    date_col: str | None = "page_date",
) -> DataFrame:
    """Per-table header binding.

    Adds ``header_row``, ``headers``, ``kept`` (``array<struct<row_idx, cells>>`` of
    data rows), and, when ``date_col`` is given, ``day_cols`` (recognised day
    headers) and ``target_col`` (leftmost day column equal to the page's day).
    Tables without a header or without a kept data row are dropped.

    Cell texts are expected trimmed, as :func:`pricefold.sources.html.page_tables`
    emits them, so matching a header needs only lower-casing and a blank cell is
    the empty string; this keeps regular expressions out of the per-cell lambdas.
    """
    req = _lower_list(required)
    is_header = F.transform("rows", lambda r: F.exists(r, lambda c: F.array_contains(req, F.lower(c))))
    # The one-row generator materialises header_row once per table; without it the
    # optimizer inlines the header search into the per-row lambdas below.
    header_row = (F.array_position(is_header, True).cast("int") - 1).alias("header_row")
    t = tables.select("*", F.inline(F.array(F.struct(header_row)))).where("header_row >= 0")
    t = t.withColumn("headers", F.get("rows", F.col("header_row")))

    def keep_row(x):
        cells = x["cells"]
        cond = (x["row_idx"] > F.col("header_row")) & (F.size(cells) > 0) & (F.size(cells) <= F.size("headers"))
        if not consider_empty_rows:
            cond = cond & F.exists(cells, lambda c: c != "")
        return cond

    indexed = F.transform("rows", lambda r, i: F.struct(i.alias("row_idx"), r.alias("cells")))
    t = t.withColumn("kept", F.filter(indexed, keep_row)).where(F.size("kept") > 0).drop("rows")
    if date_col is None:
        return t
    days = F.transform("headers", lambda h, i: F.struct(i.alias("col_idx"), h.alias("header"), header_month_day(h, required).alias("md")))
    t = t.withColumn(
        "day_cols",
        F.transform(
            F.filter(days, lambda d: d["md"].isNotNull()),
            lambda d: F.struct(d["col_idx"].alias("col_idx"), d["header"].alias("header"), d["md"]["month"].alias("month"), d["md"]["day"].alias("day")),
        ),
    )
    targets = F.filter(
        "day_cols", lambda d: (d["month"] == F.month(F.col(date_col))) & (d["day"] == F.dayofmonth(F.col(date_col)))
    )
    return t.withColumn("target_col", F.get(targets, 0)["col_idx"])


def table_layout(required=REQUIRED_HEADERS) -> Column:
    """Lower-case texts of a table's header row, day headers as ``day``; without a header, those of its first row."""
    req = _lower_list(required)
    header = F.get(F.filter("rows", lambda r: F.exists(r, lambda c: F.array_contains(req, F.lower(c)))), 0)
    texts = F.transform(header, lambda h: F.when(header_month_day(h, required).isNotNull(), "day").otherwise(F.lower(h)))
    first = F.transform(F.get("rows", 0), lambda h: F.lower(h))
    return F.coalesce(texts, first, F.array().cast("array<string>"))


def header_index(name: str) -> Column:
    """0-based position of the first header equal to ``name`` case-insensitively; -1 when absent."""
    return F.array_position(F.transform("headers", lambda h: F.lower(h)), name.lower()).cast("int") - 1


def table_rows(qt: DataFrame, keep=("page_id",)) -> DataFrame:
    """Long form: one row per kept data row and header position, with the header and cell value."""
    rows = qt.select(*keep, "table_idx", "headers", F.explode("kept").alias("r"))
    return rows.select(
        *keep,
        "table_idx",
        F.col("r.row_idx").alias("row_idx"),
        F.posexplode("headers").alias("col_idx", "header"),
        "r.cells",
    ).select(*keep, "table_idx", "row_idx", "col_idx", "header", F.get("cells", F.col("col_idx")).alias("value"))


def day_columns(qt: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per recognised day column of each quote table, with ``is_target``."""
    return qt.select(*keep, "table_idx", "target_col", F.explode("day_cols").alias("d")).select(
        *keep,
        "table_idx",
        F.col("d.col_idx").alias("col_idx"),
        F.col("d.header").alias("header"),
        F.col("d.month").alias("month"),
        F.col("d.day").alias("day"),
        F.coalesce(F.col("d.col_idx") == F.col("target_col"), F.lit(False)).alias("is_target"),
    )


def target_quotes(qt: DataFrame, keep=("page_id",), date_col: str = "page_date") -> DataFrame:
    """Commodity, sector and target-day price of each data row of tables that have a target column."""
    t = qt.where(F.col("target_col").isNotNull()).select(
        *keep,
        "table_idx",
        F.col(date_col).alias("price_date"),
        header_index("commodity").alias("_pc"),
        header_index("sectors").alias("_sc"),
        "target_col",
        F.explode("kept").alias("r"),
    )
    cells = F.col("r.cells")
    return t.select(
        *keep,
        "table_idx",
        F.col("r.row_idx").alias("row_idx"),
        F.get(cells, F.col("_pc")).alias("product"),
        F.get(cells, F.col("_sc")).alias("product_category"),
        F.get(cells, F.col("target_col")).alias("price_text"),
        "price_date",
    ).withColumn("price_value", parse_price("price_text"))


def day_cells(qt: DataFrame, keep=("page_id",)) -> DataFrame:
    """Every cell under a recognised day column, parsed as a price."""
    t = qt.select(*keep, "table_idx", "day_cols", F.explode("kept").alias("r"))
    t = t.select(*keep, "table_idx", "r", F.explode("day_cols").alias("d"))
    text = F.get(F.col("r.cells"), F.col("d.col_idx"))
    return t.select(
        *keep,
        "table_idx",
        F.col("r.row_idx").alias("row_idx"),
        F.col("d.col_idx").alias("col_idx"),
        text.alias("text"),
        parse_price(text).alias("parsed"),
    ).withColumn("ok", F.col("parsed").isNotNull())


def wide_rows(qt: DataFrame, headers=WIDE_HEADERS, keep=("page_id",)) -> DataFrame:
    """Union of quote tables by header name: one text column per listed header, null where absent."""
    idx = [header_index(h).alias(f"_i{n}") for n, h in enumerate(headers)]
    t = qt.select(*keep, "table_idx", *idx, F.explode("kept").alias("r"))
    return t.select(
        *keep,
        "table_idx",
        F.col("r.row_idx").alias("row_idx"),
        *[F.get(F.col("r.cells"), F.col(f"_i{n}")).alias(h.lower()) for n, h in enumerate(headers)],
    )


def change_checks(qt: DataFrame, keep=("page_id",)) -> DataFrame:
    """The two day prices and the stated change of each data row, for tables with exactly two day columns.

    Pages do not say from which day a change counts, so either direction may agree. A written
    number stands for every value that rounds to it. ``status`` is agrees, differs, or
    unchecked where a number is missing or a price is not above 0.
    """
    t = qt.where(F.size("day_cols") == 2).select(
        *keep, "table_idx", "day_cols", header_index("change").alias("_change"), F.explode("kept").alias("r")
    )
    cells = F.col("r.cells")
    rows = t.select(
        *keep, "table_idx", F.col("r.row_idx").alias("row_idx"),
        F.get(cells, F.col("day_cols")[0]["col_idx"]).alias("_left"),
        F.get(cells, F.col("day_cols")[1]["col_idx"]).alias("_right"),
        F.replace(F.get(cells, F.col("_change")), F.lit("%"), F.lit("")).alias("_stated"),
    )
    names = {"_left": "left_price", "_right": "right_price", "_stated": "stated_change"}
    rows = rows.select("*", *[parse_price(c).alias(n) for c, n in names.items()], *[written_range(c).alias(f"{c}_range") for c in names])
    left, right, stated = (F.col(f"{c}_range") for c in names)

    def reaches(before: Column, after: Column) -> Column:
        # after / before = 1 + change / 100, multiplied out; the factor forgives rounding of doubles only.
        low, high = 100 * after["low"], 100 * after["high"]
        return (low <= (100 + stated["high"]) * before["high"] * (1 + 1e-14)) & (
            high * (1 + 1e-14) >= (100 + stated["low"]) * before["low"]
        )

    usable = (F.col("left_price") > 0) & (F.col("right_price") > 0) & F.col("stated_change").isNotNull()
    status = (
        F.when(~F.coalesce(usable, F.lit(False)), "unchecked")
        .when(reaches(left, right) | reaches(right, left), "agrees")
        .otherwise("differs")
    )
    return rows.select(*keep, "table_idx", "row_idx", *names.values(), status.alias("status"))
