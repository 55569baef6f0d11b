"""Store a table in order as numbered pages, so that any page opens without reading those before it.

The rows are sorted by ranges, each range is numbered from the count of the ranges before
it, and pages are written in books of so many pages, one folder and one file each.  A
page's number names its book.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.session import new_run_folder

PAGE_ROWS, BOOK_PAGES = 1000, 1000


def write_pages(spark: SparkSession, df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write the rows of ``df``, least ``order`` columns first and NULL last, as pages under ``path``.

    Rows equal in these columns come in an order of their own, the same in every run.
    """
    run = new_run_folder(spark, "pages")
    keys = [*(F.col(c).asc_nulls_last() for c in order), F.col("tie")]
    ranged = df.withColumn("tie", F.xxhash64(*df.columns)).repartitionByRange(*keys)
    ranged.withColumn("run", F.spark_partition_id()).write.parquet(f"{run}/ranges")
    ranged = spark.read.parquet(f"{run}/ranges")
    # One row per range is all that this window holds.
    before = F.sum("count").over(Window.orderBy("run")) - F.col("count")
    starts = ranged.groupBy("run").count().select("run", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("run").orderBy(*keys))
    numbered = ranged.withColumn("nth", nth).join(starts, "run").withColumn("position", F.col("before") + F.col("nth") - 1)
    paged = numbered.withColumn("page", F.floor(F.col("position") / PAGE_ROWS) + 1).withColumn("book", _book(F.col("page")))
    paged.select(*df.columns, "position", "page", "book").repartition("book").sortWithinPartitions("book", "position").write.partitionBy("book").parquet(path)


def _book(page):
    return F.floor((page - 1) / BOOK_PAGES).cast("int")


def open_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """The rows of one page in order; only its book is read, and in it the row groups that hold the page."""
    book = spark.read.parquet(path).where((F.col("book") == (page - 1) // BOOK_PAGES) & (F.col("page") == page))
    return book.orderBy("position").drop("position", "page", "book")


def page_index(pages: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per page: its lines, and the ``order`` columns of its first and last row."""
    ends = [f(c, "position").alias(f"{name}_{c}") for name, f in (("first", F.min_by), ("last", F.max_by)) for c in order]
    return pages.groupBy("page").agg(F.count(F.lit(1)).alias("lines"), *ends)
