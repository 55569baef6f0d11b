"""Merge the many small files that a running alert stream leaves in its tables into few.

The stream's own folder and its commit log stay as they are, so the stream goes on from
its checkpoint.  A compaction copies the tables' current rows into few files of a new
version folder, with the list of the stream's files that they came from, and renames the
folder into place when it is complete.  Readers take the newest version and those of the
stream's files that it does not cover: all old files or all new ones.  Covered files are
no longer read; the lake's retention job may remove them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.session import folder_exists, hadoop_path, make_folder, settings
from lakewarden.streaming.records import ALERT_TABLE_SCHEMA

# Parquet codec of the alert tables.
ALERT_TABLE_CODEC = "zstd"
# Records of one envelope repeat its body; a Parquet dictionary this large holds each body once.
BODY_DICTIONARY = {"parquet.dictionary.page.size": str(32 * 1024 * 1024)}
# So many type folders are written side by side. Spark otherwise sorts the records by type, which spills all their bodies.
UNSORTED_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
TARGET_BYTES = 64 * 1024 * 1024


def _versions_folder(table_root: str) -> str:
    return f"{table_root}-compacted"


def _newest_version(spark: SparkSession, table_root: str) -> int:
    """Number of the newest complete version, 0 if the tables were never compacted."""
    if not folder_exists(spark, _versions_folder(table_root)):
        return 0
    fs, folder = hadoop_path(spark, _versions_folder(table_root))
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return max((int(n) for n in names if n.isdigit()), default=0)


def _stream_files(spark: SparkSession, table_root: str) -> set[str]:
    """Files that the stream has committed, by its own log."""
    return set(map(unquote, spark.read.schema(ALERT_TABLE_SCHEMA).parquet(table_root).inputFiles()))


def _current_rows(spark: SparkSession, table_root: str) -> list[DataFrame]:
    """The tables' records: those of the newest version, if any, and those the stream wrote since."""
    read = spark.read.schema(ALERT_TABLE_SCHEMA)
    version = _newest_version(spark, table_root)
    if not version:
        return [read.parquet(table_root)]
    folder = f"{_versions_folder(table_root)}/{version}"
    compacted = read.parquet(f"{folder}/rows")
    covered = {r.path for r in spark.read.parquet(f"{folder}/covered").collect()}
    later = sorted(_stream_files(spark, table_root) - covered)
    return [compacted, read.option("basePath", table_root).parquet(*later)] if later else [compacted]


def open_alert_tables(spark: SparkSession, table_root: str) -> DataFrame:
    """All committed records of all per-type tables."""
    return reduce(DataFrame.unionByName, _current_rows(spark, table_root))


def table_files(spark: SparkSession, table_root: str) -> DataFrame:
    """Per table_name: the data files that readers of the tables open now, and their bytes."""
    file = ["table_name", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")]
    files = reduce(DataFrame.unionByName, [rows.select(*file).distinct() for rows in _current_rows(spark, table_root)])
    return files.groupBy("table_name").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def compact_alert_tables(spark: SparkSession, table_root: str, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite every per-type table into files of about ``target_bytes``, while streams and readers go on."""
    version = _newest_version(spark, table_root) + 1
    covered = sorted(_stream_files(spark, table_root))
    tables = open_alert_tables(spark, table_root)
    folder = _versions_folder(table_root)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    make_folder(spark, f"{draft}/rows")  # stays empty if the tables are
    # Whole files are read one after another into a new one: a shuffle would carry the envelope's body with every record.
    for name, files, size in table_files(spark, table_root).collect():
        rows = tables.where(F.col("table_name") == name).coalesce(min(files, size // target_bytes + 1))
        with settings(spark, BODY_DICTIONARY | UNSORTED_FOLDERS):
            rows.write.mode("append").partitionBy("table_name").option("compression", ALERT_TABLE_CODEC).parquet(f"{draft}/rows")
    spark.createDataFrame([(p,) for p in covered], "path string").write.parquet(f"{draft}/covered")
    fs, path = hadoop_path(spark, draft)
    if not fs.rename(path, hadoop_path(spark, f"{folder}/{version}")[1]):
        raise OSError(f"cannot put version {version} of {table_root} in place")
