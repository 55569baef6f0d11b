"""Sum what lies within time ranges, without pairing ranges with the rows in them.

The rows before a range's end less the rows before its start are the rows in it.
So each range becomes two lookups in running totals, and costs the same however many
rows it holds.  Totals run within slots of time, and a small table with one row per
entity and slot carries them from slot to slot, so an entity with a third of all rows
is spread over as many tasks as it has slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.times import MICROS_PER_HOUR


def sums_in_ranges(ranges: DataFrame, rows: DataFrame, entity: Sequence[str], sums: Sequence[str], slot: int = MICROS_PER_HOUR) -> DataFrame:
    """One row per distinct range: the sums of ``sums``, and the least and greatest time, of the entity's rows in it.

    ``ranges`` has the entity's columns, ``low`` and ``high``; ``rows`` has ``at`` (all in
    microseconds, both ends included).  A range without rows has sums 0 and NULL times
    ``first_at`` and ``last_at``.  NULL entities and times match nothing.
    """
    entity, sums = list(entity), list(sums)
    looked_up = ranges.select(*entity, "low", "high").distinct().withColumn("at", F.explode(F.array("low", F.col("high") + 1)))
    known = rows.dropna(subset=[*entity, "at"]).groupBy(*entity, "at").agg(*[F.sum(c).alias(c) for c in sums]).withColumn("seen", F.col("at"))
    line = known.unionByName(looked_up, allowMissingColumns=True).withColumn("slot", F.floor(F.col("at") / slot))

    in_slot = Window.partitionBy(*entity, "slot").orderBy("at")
    before, from_here = in_slot.rangeBetween(Window.unboundedPreceding, -1), in_slot.rangeBetween(0, Window.unboundedFollowing)
    lookups = line.select(
        *entity, "slot", "at", "low", "high", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums],
        F.max("seen").over(before).alias("last"), F.min("seen").over(from_here).alias("next"),
    ).where("low IS NOT NULL")

    by_slot = Window.partitionBy(*entity).orderBy("slot")
    earlier, later = by_slot.rowsBetween(Window.unboundedPreceding, -1), by_slot.rowsBetween(1, Window.unboundedFollowing)
    carried = line.groupBy(*entity, "slot").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("seen").alias("most"), F.min("seen").alias("least")
    ).select(
        *entity, "slot", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums],
        F.max("most").over(earlier).alias("last_before"), F.min("least").over(later).alias("next_after"),
    )
    is_end = F.col("at") > F.col("high")
    found = lookups.join(carried, [*entity, "slot"]).groupBy(*entity, "low", "high").agg(
        *[F.sum((F.col(c) + F.col(f"{c}_before")) * F.when(is_end, 1).otherwise(-1)).alias(c) for c in sums],
        F.min(F.when(~is_end, F.coalesce("next", "next_after"))).alias("first_at"),
        F.max(F.when(is_end, F.coalesce("last", "last_before"))).alias("last_at"),
    )
    inside = F.col("first_at") <= F.col("high")
    return found.withColumn("last_at", F.when(inside, F.col("last_at"))).withColumn("first_at", F.when(inside, F.col("first_at")))
