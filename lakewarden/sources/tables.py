"""Open lake tables by path.

A lake table is a folder of Parquet files written by Spark's committers (batch
jobs) or by the streaming file sink (which keeps a ``_spark_metadata`` log).
Reading the folder root returns exactly the committed files: uncommitted task
output lives under ``_temporary`` and staging copies live outside the table,
and Spark skips names starting with ``_`` or ``.``.  With a metadata log,
Spark reads only the files the log lists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def open_table(spark: SparkSession, path: str, schema=None, merge_schema: bool = False) -> DataFrame:
    """The current state of the table at ``path``.

    ``merge_schema`` unions the schemas of files written before and after an
    additive schema change (new columns read as NULL in old rows).  It reads
    every file footer, so it is off unless the table may have evolved.
    """
    reader = spark.read.option("mergeSchema", merge_schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
