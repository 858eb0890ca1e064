"""Layout of the customer-satisfaction exports.

The exports carry a key, a fixed, ordered list of numeric feature columns and
(for the training export) a 0/1 target. Column order fixes the vector slots:
slot ``i`` of every feature vector holds the column at table position
``i + 1``. The authoritative layout is the ``feature_catalog`` table; the rule
below restates it for code that must build SQL text without reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ID_COL = "ID"
TARGET_COL = "TARGET"

# Feature families of the export in column order: (name or prefix, type, count).
# A count of None is a single column named exactly; otherwise the columns are
# prefix_001 .. prefix_<count>.
FEATURE_FAMILIES = [
    ("region_code", "int", None),
    ("age", "int", None),
    ("amt", "double", 63),
    ("flag", "int", 79),
    ("cnt", "int", 112),
    ("bal", "double", 59),
    ("chg", "double", 18),
    ("tenure_months", "int", None),
    ("prod_count", "int", None),
    ("mortgage_value", "double", None),
]


def export_feature_layout() -> list[tuple[str, str]]:
    """(column name, declared type) of every feature, in column order."""
    out: list[tuple[str, str]] = []
    for name, dtype, count in FEATURE_FAMILIES:
        if count is None:
            out.append((name, dtype))
        else:
            out.extend((f"{name}_{i:03d}", dtype) for i in range(1, count + 1))
    return out


def export_feature_columns() -> list[str]:
    return [name for name, _ in export_feature_layout()]


def catalog_layout(catalog: DataFrame) -> list[tuple[str, int, str, str]]:
    """(column_name, position, role, declared_type) of the catalog, by position.

    The catalog is a data dictionary with one row per export column, so
    collecting it moves schema-sized metadata only.
    """
    rows = (
        catalog.select("column_name", "position", "role", "declared_type")
        .orderBy("position")
        .collect()
    )
    return [(r.column_name, int(r.position), r.role, r.declared_type) for r in rows]


Layout = list[tuple[str, int, str, str]]


def catalog_features(layout: Layout) -> list[str]:
    """Feature column names of a catalog layout, in position order."""
    return [name for name, _, role, _ in layout if role == "feature"]
