"""Flatten raw records into the 17 common columns of the share table.

Each category keeps a different subset of fields: write lines drop
``downloadRange`` and ``responseBodySize``, delete lines also drop
``conditionsUsed``. Dropped fields are NULL in the table even when the raw
line had a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.schema import BLANKED_FIELDS, FLAT_COLUMNS, FLAT_NAMES, PROPERTY_NAMES


def _field(name: str) -> Column:
    return F.col(f"properties.{name}") if name in PROPERTY_NAMES else F.col(name)


def flatten(raw: DataFrame, category: str) -> DataFrame:
    """Project one category's raw records to the fields that category keeps
    (17 for read, 15 for write, 14 for delete), lifting ``properties``."""
    kept = [n for n in FLAT_NAMES if n not in BLANKED_FIELDS[category]]
    return raw.select(*[_field(n).alias(n) for n in kept])


def conform(df: DataFrame) -> DataFrame:
    """Add absent flat columns as typed NULLs and order all 17."""
    present = set(df.columns)
    return df.select(
        *[F.col(n) if n in present else F.lit(None).cast(t).alias(n) for n, t in FLAT_COLUMNS]
    )


def union_categories(read: DataFrame, write: DataFrame, delete: DataFrame) -> DataFrame:
    """UNION ALL of the three flattened categories, matched by name."""
    return conform(read).unionByName(conform(write)).unionByName(conform(delete))


def mask_by_category(raw: DataFrame, category_col: str = "category", keep: tuple[str, ...] = ()) -> DataFrame:
    """Single-scan form of flatten + conform + union: 17 columns where each
    field a row's category drops is NULL (after the ``keep`` columns).
    Duplicates are kept."""
    cat = F.col(category_col)
    cols = [F.col(k) for k in keep]
    for name, dtype in FLAT_COLUMNS:
        dropping = [c for c, fields in BLANKED_FIELDS.items() if name in fields]
        value = _field(name)
        if dropping:
            value = F.when(~cat.isin(*dropping), value)
        cols.append(value.cast(dtype).alias(name))
    return raw.select(*cols)
