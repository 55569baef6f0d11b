"""Row counts and distinct values, as lazy aggregations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``rows``, ``is_empty``.

    Each count is a separate partial-then-final aggregate (no row is moved);
    the results are unioned into one small frame.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("is_empty", F.col("rows") == 0)
