"""Lake-safe column names.

A raw export header such as ``Severity (Level)`` becomes ``Severity_Level``:
every space turns into ``_`` and brackets, parentheses, newlines and tabs are
deleted.  Case, commas and dots are kept.  Two names that become equal when
case is ignored are refused, since most SQL engines would treat them as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Characters deleted from a name; the space alone is replaced by "_".
DELETED_CHARS = "[]()\n\t"


class ColumnNameCollision(ValueError):
    """Two raw names clean to the same name (ignoring case)."""


def clean_name(name: str) -> str:
    """Clean one column name."""
    out = name.replace(" ", "_")
    for ch in DELETED_CHARS:
        out = out.replace(ch, "")
    return out


def clean_names(names: list[str]) -> list[str]:
    """Clean a list of names, refusing case-insensitive collisions."""
    cleaned = [clean_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        key = new.lower()
        if key in seen:
            raise ColumnNameCollision(
                f"columns {seen[key]!r} and {raw!r} both clean to {new!r}"
            )
        seen[key] = raw
    return cleaned


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every top-level column of ``df`` in one projection."""
    return df.toDF(*clean_names(df.columns))


def name_mapping(spark, names: list[str]) -> DataFrame:
    """The raw-to-clean mapping as a DataFrame (position, raw_name, clean_name)."""
    rows = [(i + 1, raw, new) for i, (raw, new) in enumerate(zip(names, clean_names(names)))]
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string")
