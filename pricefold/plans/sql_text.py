"""Building blocks for the reference SQL that sits beside the jobs (DuckDB dialect).

The reference SQL states each job's result as one query over the stored tables,
registered as views under their names; the tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pricefold.functions.units import catalog_rows

# Unicode white space, as a regular-expression class (RE2 syntax).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def ustrip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def key_sql(expr: str) -> str:
    return f"lower({ustrip_sql(expr)})"


def catalog_values_sql(corrected: bool = True) -> str:
    """The unit catalog as a VALUES list: (category, unit, base_unit, factor, priority)."""
    rows = []
    for category, unit, base, factor, priority in catalog_rows(corrected):
        base_sql = "NULL" if base is None else f"'{base}'"
        rows.append(f"('{category}', '{unit}', {base_sql}, {factor!r}::DOUBLE, {priority})")
    return "(VALUES " + ", ".join(rows) + ") AS cat(category, unit, base_unit, factor, priority)"
