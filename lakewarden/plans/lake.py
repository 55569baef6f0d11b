"""Lake tables derived from a landing folder, written once and then read.

Analytics are defined over the ingested tables (the merged syslog table, the
indicator table, the alert records), not over raw landing data.  Computing
those from the raw data in every query would re-run the merge or re-parse the
JSON each time; instead the first query that needs one writes it as Parquet
under ``spark.checkpoint.dir`` and later queries read it, with column pruning.

A stored table is reused only within the same Spark application and only while
the source files it was built from are unchanged (same names, sizes and
modification times), so a new delivery is never answered from a stale table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakewarden.session import hadoop_path, new_run_folder, shared_folder, source_path
from lakewarden.sources.tables import table_exists

_stored: dict[tuple, str] = {}
_lock = threading.RLock()


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return (path, None)
    it = fs.listFiles(p, True)
    files = []
    while it.hasNext():
        st = it.next()
        files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (path, tuple(sorted(files)))


def stored_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    sources: Sequence[str],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """The table ``name`` built from ``sources`` of ``source_dir``, written on first use."""
    key = (
        spark.sparkContext.applicationId,
        shared_folder(spark),
        source_dir.rstrip("/"),
        name,
        tuple(_fingerprint(spark, source_path(source_dir, s)) for s in sources),
    )
    with _lock:
        path = _stored.get(key)
        if path is None or not table_exists(spark, path):
            path = new_run_folder(spark, f"lake-{name}")
            build().write.option("compression", "zstd").parquet(path)
            _stored[key] = path
    return spark.read.parquet(path)
