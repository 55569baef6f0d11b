"""As-of join: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join.  Joining on the key and filtering on time would pair
every left row with every earlier right row of its key, which explodes for a
busy key.  Instead both sides are unioned and ordered by time per key, and
each left row takes the last right row seen so far.  To keep a hot key out of
a single task, the ordering window is partitioned by (key, time bucket); the
latest right row of all earlier buckets is carried in through a second window
over one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_order: list[str],
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Left rows (repeats kept) that have a match, with a ``match`` struct column.

    ``right_order`` columns (starting with ``right_time``) must order the right
    rows of one key totally; the greatest one at or before the left time wins,
    and a right row at exactly the left time counts.
    """
    lcols = list(left.columns)
    rcols = list(right.columns)
    ver = F.struct(*[F.col(c).alias(c) for c in right_order], F.struct(*[F.col(c) for c in rcols]).alias("row"))
    r = right.select(F.col(key).alias("__k"), F.col(right_time).alias("__t"), F.lit(0).alias("__kind"), ver.alias("__ver"))
    left_struct = F.struct(*[F.col(c) for c in lcols])
    lt = left.select(F.col(key).alias("__k"), F.col(left_time).alias("__t"), F.lit(1).alias("__kind"), left_struct.alias("__left"))
    rt = r.withColumn("__left", F.lit(None).cast(lt.schema["__left"].dataType))
    lt = lt.withColumn("__ver", F.lit(None).cast(r.schema["__ver"].dataType))
    both = rt.unionByName(lt).withColumn("__b", F.floor(F.unix_micros("__t") / F.lit(bucket_micros)))
    within = (
        Window.partitionBy("__k", "__b").orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    )
    both = both.withColumn("__in", F.max("__ver").over(within))
    # One row per (key, bucket) holding any row, so every left row finds its carry.
    per_bucket = both.groupBy("__k", "__b").agg(F.max("__ver").alias("__bmax"))
    earlier = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.max("__bmax").over(earlier)).drop("__bmax")
    lefts = both.where(F.col("__kind") == 1).join(carry, ["__k", "__b"], "left")
    best = F.greatest(F.col("__in"), F.col("__carry"))
    return lefts.where(best.isNotNull()).select(
        *[F.col(f"__left.{c}").alias(c) for c in lcols], best.alias("match")
    )
