"""Bulk keyed edits to the dimension and configuration tables, followed by a constraint recheck."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricefold.operators import quality as QC
from pricefold.operators.merge import apply_keyed_edits
from pricefold.session import new_table_path
from pricefold.sources.store import write_new

# Primary key of each table the admin screens edit.
EDITABLE_KEYS = {
    "price_sources": ["source_id"],
    "products": ["product_id"],
    "locations": ["location_id"],
    "measure_units": ["unit_id"],
    "currencies": ["currency_id"],
    "product_inputs": ["input_id"],
}


class EditedTables:
    """The stored tables with keyed change sets applied and written under ``target``; unchanged tables read through."""

    def __init__(self, base, changes: dict[str, DataFrame], target: str, order_col: str = "seq"):
        self._base = base
        self._edited = {
            name: write_new(apply_keyed_edits(base[name], edits, EDITABLE_KEYS[name], order_col), f"{target}/{name}")
            for name, edits in changes.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._edited[name] if name in self._edited else self._base[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def apply_admin_edits(base, changes: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Apply create/edit/delete change sets by key, then list every constraint the edited tables break.

    The edited tables are written under ``target``.

    ``changes`` maps a table name to rows of that table plus ``op`` and ``seq``
    (later ``seq`` wins per key).
    """
    unknown = set(changes) - set(EDITABLE_KEYS)
    if unknown:
        raise ValueError(f"tables not editable: {', '.join(sorted(unknown))}")
    return QC.violations(EditedTables(base, changes, target or new_table_path(base.spark, "edited_tables")))
