"""Data layout before a write, and caching of inputs that several actions read."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Partition counts used before writing each kind of table.
SYSLOG_WRITE_PARTITIONS = 6
FEED_WRITE_PARTITIONS = 4
ATTRIBUTE_WRITE_PARTITIONS = 4


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly before a write without changing any row.

    With a count, a round-robin repartition gives exactly that many similar
    partitions (and files).  Without one, a ``rebalance`` hint lets AQE choose
    partition sizes from the real data, which is what a growing table wants.
    """
    if partitions is None:
        return df.hint("rebalance")
    return df.repartition(partitions)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the duration of a block and always release it.

    Lost cached blocks are recomputed from lineage, so an executor loss costs
    time, not correctness.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
