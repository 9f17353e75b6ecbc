"""The unit-of-measure catalog used to convert quoted prices to base units.

A factor is the number of units in one base unit (1 kg = 0.001 tonne, so the
tonne factor is 0.001). The catalog is a fixed literal of 25 units, so it is
broadcast wherever it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.functions.text import key

# Category, base unit and (unit, factor) pairs, factor = units per one base unit,
# in lookup order: the first category holding a code wins.
CATALOG = [
    ("area", "m2", [("m2", 1.0), ("acre", 0.0002471053815)]),
    ("days", "mo", [("mo", 1.0), ("yr", 1 / 12)]),
    ("energy", "kWh", [("kWh", 1.0), ("MWh", 0.001), ("MMBtu", 0.00341214)]),
    (
        "mass",
        "kg",
        [
            ("kg", 1.0),
            ("tonne", 0.001),
            ("g", 1000.0),
            ("oz t", 1 / 0.0311035),
            ("ton (US)", 0.0011023113109244),
            ("lb", 2.20462),
            ("candy", 0.003937007),
        ],
    ),
    (
        "volume",
        "L",
        [
            ("L", 1.0),
            ("m3", 0.001),
            ("% vol/hl", 0.01),
            ("kL", 0.001),
            ("gal", 1 / 3.78541),
            ("bbl", 0.0062898108),
        ],
    ),
    # Counted units: each is its own base unit.
    ("unit", None, [("dozen", 1.0), ("gj", 1.0), ("1000 cans", 1.0), ("%", 1.0), ("1000 board feet", 1.0)]),
]

# Factors as first published for the scraper, kept for parity checks: yr, oz t and
# gal were inverted and MMBtu was 10^6 too large there.
PUBLISHED_FACTORS = {"yr": 12.0, "oz t": 0.0311035, "gal": 3.78541, "MMBtu": 3412.14}

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("base_unit", T.StringType()),
        T.StructField("factor", T.DoubleType()),
        T.StructField("priority", T.IntegerType()),
    ]
)


def catalog_rows(corrected: bool = True) -> list[tuple]:
    rows = []
    for priority, (category, base, units) in enumerate(CATALOG):
        for unit, factor in units:
            if not corrected:
                factor = PUBLISHED_FACTORS.get(unit, factor)
            rows.append((category, unit, base, float(factor), priority))
    return rows


def unit_catalog(spark: SparkSession, corrected: bool = True) -> DataFrame:
    """The catalog as a small DataFrame ``(category, unit, base_unit, factor, priority)``.

    ``base_unit`` is null for counted units, whose base is the unit itself.
    """
    return spark.createDataFrame(catalog_rows(corrected), CATALOG_SCHEMA)


def lookup_units(df: DataFrame, code_col: str, catalog: DataFrame, prefix: str = "") -> DataFrame:
    """Left-join catalog entries on a unit code, case-insensitively after trimming.

    Adds ``{prefix}category``, ``{prefix}base_unit`` (the code itself for counted
    units) and ``{prefix}factor``; nulls when the code is not in the catalog.
    """
    cat =F.broadcast(
        catalog.select(
            F.lower("unit").alias("_ukey"),
            F.col("category").alias("_cat"),
            F.col("base_unit").alias("_base"),
            F.col("factor").alias("_factor"),
            F.col("priority").alias("_prio"),
        )
        # First category in lookup order wins when a code sits in several.
        .groupBy("_ukey")
        .agg(F.min_by(F.struct("_cat", "_base", "_factor"), "_prio").alias("_hit"))
    )
    joined = df.join(cat, key(F.col(code_col)) == F.col("_ukey"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.col("_hit._cat").alias(f"{prefix}category"),
        F.when(F.col("_hit").isNotNull(), F.coalesce(F.col("_hit._base"), F.col(code_col))).alias(f"{prefix}base_unit"),
        F.col("_hit._factor").alias(f"{prefix}factor"),
    )
