"""Where a job may write: folders under the cluster's shared checkpoint folder.

Jobs that write lake tables, staging copies or stream checkpoints need a folder
that every executor can reach.  The cluster names it in ``spark.checkpoint.dir``;
we read it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset, because a machine-local default would silently
    break on a multi-node cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder.

    The SparkContext only picks the setting up at start; a session created
    without it gets it here from the SQL conf, if that is set.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of a job (not created yet)."""
    return f"{shared_folder(spark)}/lakewarden/{label}-{uuid.uuid4().hex[:12]}"


def source_path(source_dir: str, table: str) -> str:
    """Path of one landed source table (``<dir>/<table>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system's object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging copies only)."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files (names not starting with ``_`` or ``.``) under ``path``."""
    fs, p = hadoop_path(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_path(spark, path)
    fs.mkdirs(p)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a block with some of the session's settings changed."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffles_released(spark: SparkSession):
    """Delete the shuffle files of every query run inside as soon as that query has ended.

    For jobs that store their steps as tables: otherwise the files of all steps stay on the
    executors' disks until the driver happens to collect garbage.
    """
    return settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
