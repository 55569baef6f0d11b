"""Per-entity time-ordered operations that survive a hot entity.

A window partitioned by host alone sends all of one host's rows to one task;
with one host sending a tenth of all lines that task would hold a tenth of
the table.  These helpers partition by (entity, time bucket) instead, so the
rows move in one shuffle spread over many tasks, and carry what a bucket
needs from the entity's earlier buckets through a small table of one row per
(entity, bucket).  Results equal those of the unbucketed window.

Windows use range frames over epoch microseconds, so rows tied in time always
see each other, whatever order Spark puts them in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width: one hour of event time.
HOUR_MICROS = 3_600_000_000

_B, _M = "__bucket", "__micros"


def _bucketed(df: DataFrame, time_col: str, width: int) -> DataFrame:
    micros = F.unix_micros(F.col(time_col))
    return df.withColumn(_M, micros).withColumn(_B, F.floor(micros / F.lit(width)))


def previous_time(
    df: DataFrame, entity: Sequence[str], time_col: str, out: str = "prev_time", width: int = HOUR_MICROS
) -> DataFrame:
    """Add, per row, the greatest time of the entity's *other* rows that is not later.

    A row tied in time with another row of the entity gets its own time; a row
    with no earlier row gets NULL.  Rows with a NULL time are dropped.
    """
    entity = list(entity)
    x = _bucketed(df.where(F.col(time_col).isNotNull()), time_col, width)
    w = Window.partitionBy(*entity, _B).orderBy(_M)
    x = x.withColumn("__before", F.max(_M).over(w.rangeBetween(Window.unboundedPreceding, -1))).withColumn(
        "__ties", F.count(F.lit(1)).over(w.rangeBetween(0, 0))
    )
    carry = (
        x.groupBy(*entity, _B)
        .agg(F.max(_M).alias("__bmax"))
        .withColumn("__carry", F.lag("__bmax").over(Window.partitionBy(*entity).orderBy(_B)))
        .drop("__bmax")
    )
    x = x.join(carry, on=entity + [_B], how="inner")
    prev = F.when(F.col("__ties") > 1, F.col(_M)).otherwise(F.coalesce("__before", "__carry"))
    return x.withColumn(out, F.timestamp_micros(prev)).drop(_B, _M, "__before", "__ties", "__carry")


def session_numbers(
    df: DataFrame, entity: Sequence[str], time_col: str, gap_seconds: float, out: str = "session_no",
    width: int = HOUR_MICROS,
) -> DataFrame:
    """Number each entity's rows into sessions (1, 2, ...) split by gaps longer than ``gap_seconds``.

    Rows with a NULL time are dropped.
    """
    entity = list(entity)
    gap = F.lit(int(gap_seconds * 1_000_000))
    x = _bucketed(df.where(F.col(time_col).isNotNull()), time_col, width)
    w = Window.partitionBy(*entity, _B).orderBy(_M)
    lag = F.lag(_M).over(w)
    x = x.withColumn("__ls", (lag.isNotNull() & (F.col(_M) - lag > gap)).cast("long"))
    x = x.withColumn("__run", F.sum("__ls").over(w.rangeBetween(Window.unboundedPreceding, 0)))
    per_entity = Window.partitionBy(*entity).orderBy(_B)
    summary = (
        x.groupBy(*entity, _B)
        .agg(F.min(_M).alias("__bmin"), F.max(_M).alias("__bmax"), F.sum("__ls").alias("__bls"))
        .withColumn("__pmax", F.lag("__bmax").over(per_entity))
        .withColumn("__first", (F.col("__pmax").isNull() | (F.col("__bmin") - F.col("__pmax") > gap)).cast("long"))
        .withColumn(
            "__offset",
            F.coalesce(F.sum(F.col("__bls") + F.col("__first")).over(per_entity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(*entity, _B, "__first", "__offset")
    )
    x = x.join(summary, on=entity + [_B], how="inner")
    return x.withColumn(out, F.col("__offset") + F.col("__first") + F.col("__run")).drop(
        _B, _M, "__ls", "__run", "__first", "__offset"
    )


def previous_row(df: DataFrame, order: Sequence[str], out_cols: Sequence[str], time_col: str | None = None,
                 width: int = 86_400_000_000) -> DataFrame:
    """Add, per row, ``prev_<c>`` for ``out_cols`` of the row just before it in ``order``.

    ``order`` must be a total order whose first column is a timestamp
    (``time_col``, default the first order column).  There is no entity, so
    instead of one window over all rows (a single task), rows are windowed per
    time bucket and the last row of the nearest earlier bucket is carried in.
    """
    order = list(order)
    time_col = time_col or order[0]
    x = _bucketed(df, time_col, width)
    key = F.struct(*[F.col(c) for c in order] + [F.col(c).alias("v_" + c) for c in out_cols])
    w = Window.partitionBy(_B).orderBy(*order)
    x = x.withColumn("__prev", F.lag(key).over(w))
    carry = (
        x.groupBy(_B).agg(F.max(key).alias("__last"))
        .withColumn("__carry", F.lag("__last").over(Window.orderBy(_B)))
        .drop("__last")
    )
    x = x.join(carry, _B, "inner")
    prev = F.coalesce("__prev", "__carry")
    for c in out_cols:
        x = x.withColumn("prev_" + c, prev.getField("v_" + c))
    return x.drop(_B, _M, "__prev", "__carry")
