"""Upsert a batch into a keyed table, as DataFrames.

Semantics (the same as a Delta ``MERGE ... WHEN MATCHED UPDATE * WHEN NOT
MATCHED INSERT *``):

* every target row whose key matches a source row is replaced by that source
  row; repeated target rows stay repeated, all carrying the new values;
* target rows without a match are kept, source rows without a match are added;
* nothing is deleted, and a NULL key never matches, so NULL-key source rows are
  always added and NULL-key target rows always kept;
* extra source columns are ignored; a missing one is an error.

The source must hold at most one row per non-NULL key (use ``dedupe_by_key``).

Plan: target LEFT JOIN source gives the kept and replaced rows in one pass,
and source LEFT ANTI JOIN the distinct target keys gives the new rows.  Both
joins are on the key, so AQE may broadcast a small batch or split a skewed
target partition; the distinct keeps a hot key down to one row before the
anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_SRC = "__src_"
_HIT = "__matched"


class SchemaMismatch(ValueError):
    """A batch cannot be written to a table without changing the table's schema."""


def _quoted(columns: Sequence[str]) -> list[str]:
    return [f"`{c}`" for c in columns]


def align_to(source: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Select the target's columns from the source; raise if any is missing."""
    missing = [c for c in target_columns if c not in source.columns]
    if missing:
        raise SchemaMismatch(f"batch lacks table columns {missing}")
    return source.select(*_quoted(target_columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; returns the new table contents.

    Columns are written as SQL text: building them one by one takes longer than merging a small batch.
    """
    keys = list(keys)
    cols = target.columns
    src = align_to(source, cols).selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in target.dtypes])
    renamed = src.selectExpr(*[f"`{c}`" if c in keys else f"`{c}` AS `{_SRC + c}`" for c in cols], f"true AS {_HIT}")
    any_null_key = " OR ".join(f"`{k}` IS NULL" for k in keys)
    # NULL keys never match: route those rows around the join, so a large set
    # of NULL-key rows never piles up in the one partition NULL hashes to.
    null_keyed = target.where(any_null_key)
    keyed = target.where(f"NOT ({any_null_key})")
    updated = keyed.join(renamed, on=keys, how="left").selectExpr(
        *[f"`{c}`" if c in keys else f"IF({_HIT}, `{_SRC + c}`, `{c}`) AS `{c}`" for c in cols]
    )
    target_keys = keyed.select(*_quoted(keys)).distinct()
    inserted = src.join(target_keys, on=keys, how="left_anti").select(*_quoted(cols))
    return updated.unionByName(null_keyed).unionByName(inserted)
