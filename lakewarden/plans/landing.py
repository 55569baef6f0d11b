"""The landing folder listing: reader formats and daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.times import utc_date
from lakewarden.sources.formats import classify_landed_files


def landed_formats(files: DataFrame) -> DataFrame:
    """file_id, path, format and compression of every landed file."""
    return classify_landed_files(files).select("file_id", "path", "format", "compression")


def landed_volume_by_format(files: DataFrame) -> DataFrame:
    """Files, bytes and empty files per UTC day of modification and reader format."""
    c = classify_landed_files(files)
    return c.groupBy(utc_date(F.col("modified_at")).alias("day"), "format").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_files"),
    )
