"""Keep one row per key with a deterministic survivor.

The survivor is the row with the greatest ``latest`` columns (compared in
order); rows still tied are ordered by their remaining columns compared as text,
NULL first, and the first one wins.  All NULL keys form one group.

Written as ``row_number() == 1`` over a window partitioned by the key: Spark
plans this as a ``WindowGroupLimit`` that keeps the top row per key inside each
input partition *before* the shuffle and again after it, so a key holding a
third of all rows is cut down map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _q(c: str):
    return F.col(f"`{c}`")


def _as_text(df: DataFrame, c: str):
    dtype = dict(df.dtypes)[c]
    if dtype.startswith("map"):
        return F.to_json(_q(c))
    if dtype == "string":
        return _q(c)
    return _q(c).cast("string")


def first_per_key(df: DataFrame, keys: Sequence[str], order) -> DataFrame:
    """One row per key: the first row in ``order`` (a list of sort Columns)."""
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    latest: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` value; see the module docstring for the survivor."""
    keys, latest = list(keys), list(latest)
    rest = [c for c in df.columns if c not in keys and c not in latest]
    order = [_q(c).desc_nulls_last() for c in latest] + [_as_text(df, c).asc_nulls_first() for c in rest]
    return first_per_key(df, keys, order)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    ``order`` must break all ties (for example a fetch id), so the survivor is
    deterministic.
    """
    return first_per_key(df, keys, [_q(c).desc_nulls_last() for c in order])
