"""Text column expressions shared by the jobs.

All are built-in expressions, so they stay inside whole-stage code generation.
``trim`` only removes ASCII spaces, so white space here means Unicode white
space (no-break and ideographic spaces included), matched with Java's
Unicode character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators 0x1C-0x1F that Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"
_ANY_WS = rf"(?U){_WS}+"

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space; case and inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def key(c) -> Column:
    """Join key for names and codes: Unicode-trimmed, then lower-cased. No accent folding."""
    return F.lower(ustrip(c))


def blank_to_null(c) -> Column:
    """Null for empty strings, the value otherwise."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_text(c) -> Column:
    """Unicode-trimmed text with empty results as null."""
    return blank_to_null(ustrip(c))


def _number_text(c) -> Column:
    """Scraped number text without commas and white space; null when it is no decimal number."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(c), ",", ""), _ANY_WS, "")
    return F.when(cleaned.rlike(_DECIMAL), cleaned)


def parse_price(c) -> Column:
    """Scraped price text to ``decimal(18,4)``: commas and all white space removed.

    Rounds half up; unreadable text ('-', empty, NaN, overflow) gives null.
    """
    return _number_text(c).try_cast("decimal(18,4)")


def written_range(c) -> Column:
    """``struct(low, high)``: the values within half a unit of the last digit of a scraped number."""
    text = _number_text(c)
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    value, half = text.try_cast("double"), F.lit(0.5) * F.pow(F.lit(10.0), exponent - decimals)
    return F.struct((value - half).alias("low"), (value + half).alias("high"))


def parse_number(c) -> Column:
    """Decimal text read as a double; null for anything else, such as ``5d``, ``0x1p3`` or ``inf``."""
    text = ustrip(c)
    return F.when(text.rlike(_DECIMAL), text).try_cast("double")


def split_words(c) -> Column:
    """The words of a text, split at any Unicode white space."""
    return F.split(ustrip(c), _ANY_WS)


def parse_flag(c) -> Column:
    """True only for the text 'true' in any case and spacing; '1', 'yes' and null are false."""
    return F.coalesce(key(c) == F.lit("true"), F.lit(False))
