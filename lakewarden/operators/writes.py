"""Write lake tables: create, append with schema evolution, overwrite, upsert.

Tables are Parquet folders.  Two rules make the writes safe without a
transaction log:

* A write that replaces data the same plan reads (upsert, purge, overwrite)
  writes the new contents beside the table and then switches folders by
  renaming.  A failure at any step leaves the old contents in place.
* A batch is checked against the table's schema before anything is written, so
  a type conflict fails with the table unchanged.

Where Delta Lake is available, ``MERGE INTO`` and ``replaceWhere`` give the same
results atomically; this module targets plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakewarden.functions.names import clean_column_names, clean_names
from lakewarden.functions.times import local_time_to_utc
from lakewarden.operators.dedupe import dedupe_by_key
from lakewarden.operators.layout import rebalance
from lakewarden.operators.merge import SchemaMismatch, upsert
from lakewarden.session import hadoop_path, remove_own_folder
from lakewarden.sources.tables import open_table, table_exists


# Tables whose current contents this process wrote as a whole.
_written: set[str] = set()

# Batches that are appended in one write; the plan of a write grows with their number.
BATCHES_AT_ONCE = 32


def check_append_schema(table: T.StructType, batch: T.StructType) -> list[str]:
    """Raise on a column whose type differs; return the batch's new columns."""
    have = {f.name.lower(): f for f in table.fields}
    new = []
    for f in batch.fields:
        old = have.get(f.name.lower())
        if old is None:
            new.append(f.name)
        elif old.dataType != f.dataType or old.name != f.name:
            raise SchemaMismatch(
                f"column {f.name!r}: table has {old.name} {old.dataType.simpleString()}, "
                f"batch has {f.dataType.simpleString()}"
            )
    return new


def create_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a new table; fails if one exists."""
    rebalance(df, partitions).write.mode("errorifexists").parquet(path)
    _written.add(path)


def append_evolve(spark: SparkSession, df: DataFrame, path: str, partitions: int | None = None) -> list[str]:
    """Create the table or append ``df`` to it, adding any new columns.

    Returns the names of columns the batch added.  Old rows read NULL in them.
    """
    return append_batches(spark, [df], path, partitions)


def append_batches(
    spark: SparkSession, batches: Iterable[DataFrame], path: str, partitions: int | None = None, at_once: int = BATCHES_AT_ONCE
) -> list[str]:
    """Append every batch whole and in order, as ``append_evolve`` does one; returns all columns they added.

    The table's schema is read once and then followed from batch to batch.  Successive batches
    with the same columns share a write.  A batch that conflicts with the table raises after
    those before it are written.
    """
    exists = table_exists(spark, path)
    table = open_table(spark, path, merge_schema=True).schema if exists else T.StructType([])
    added, waiting = [], []

    def write() -> None:
        nonlocal exists
        if waiting:
            rows = reduce(DataFrame.union, waiting)
            if exists:
                rebalance(rows, partitions).write.mode("append").parquet(path)
            else:
                create_table(rows, path, partitions)
            exists = True
            waiting.clear()

    try:
        for df in batches:
            schema = df.schema
            new = check_append_schema(table, schema)
            if waiting and (len(waiting) == at_once or schema != waiting[0].schema):
                write()
            table = T.StructType(table.fields + [f for f in schema.toNullable().fields if f.name in new])
            added += new
            waiting.append(df)
    except SchemaMismatch:
        write()
        raise
    write()
    return added


def replace_table(spark: SparkSession, df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the table's contents with ``df``, which may read the table itself.

    The new contents are written once, to a hidden folder beside the table, and
    take the table's place by renaming.  Until then readers see the old contents;
    a failed switch puts them back.  The old folder is removed if this process
    wrote it and otherwise stays beside the table as ``.<name>-replaced-<id>``.
    """
    fs, target = hadoop_path(spark, path)
    run = uuid.uuid4().hex[:12]
    fresh, old = (f"{target.getParent()}/.{target.getName()}-{kind}-{run}" for kind in ("new", "replaced"))
    fresh_path, old_path = hadoop_path(spark, fresh)[1], hadoop_path(spark, old)[1]
    try:
        rebalance(df, partitions).write.parquet(fresh)
        replaced = fs.exists(target)
        if replaced and not fs.rename(target, old_path):
            raise OSError(f"cannot move {path} aside")
        try:
            if not fs.rename(fresh_path, target):
                raise OSError(f"cannot put the new contents at {path}")
        except Exception:
            if replaced:
                fs.rename(old_path, target)
            raise
    except Exception:
        remove_own_folder(spark, fresh)
        raise
    if replaced and path in _written:
        remove_own_folder(spark, old)
    _written.add(path)
    spark.catalog.refreshByPath(path)


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    overwrite_schema: bool = False,
    partitions: int | None = None,
) -> None:
    """Clean column names and replace the table's contents.

    Times are not converted.  A schema different from the table's is refused
    unless ``overwrite_schema`` is set; the table is then left as it was.
    """
    df = clean_column_names(df)
    if table_exists(spark, path) and not overwrite_schema:
        current = open_table(spark, path, merge_schema=True).schema
        if [(f.name, f.dataType) for f in current.fields] != [(f.name, f.dataType) for f in df.schema.fields]:
            raise SchemaMismatch("batch schema differs from the table; pass overwrite_schema=True")
    replace_table(spark, df, path, partitions)


def normalise_batch(df: DataFrame) -> DataFrame:
    """Local times to UTC, then lake-safe column names."""
    return clean_column_names(local_time_to_utc(df))


def save_or_merge(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    latest: Sequence[str] = (),
    partitions: int | None = None,
    dedupe_on_create: bool = False,
) -> dict:
    """Normalise a batch, then create, append to or merge into the table.

    * missing table: create it from the batch (duplicate keys kept unless
      ``dedupe_on_create``);
    * empty table: append, adding new columns;
    * populated table: keep one batch row per key (``latest`` picks it) and
      upsert on ``keys``.

    ``keys`` are given by their raw names and cleaned like the columns.
    """
    raw_keys, raw_latest = list(keys), list(latest)
    keys = clean_names(raw_keys)
    if not table_exists(spark, path):
        batch = dedupe_by_key(df, raw_keys, raw_latest) if dedupe_on_create else df
        create_table(normalise_batch(batch), path, partitions)
        return {"status": "created", "table": path}
    target = open_table(spark, path, merge_schema=True)
    if target.isEmpty():
        append_evolve(spark, normalise_batch(df), path, partitions)
        return {"status": "appended", "table": path}
    # One row per key, chosen on the delivered (raw) text, then normalised.
    batch = normalise_batch(dedupe_by_key(df, raw_keys, raw_latest))
    merged = upsert(target, batch, keys)
    replace_table(spark, merged, path, partitions)
    return {"status": "merged", "table": path}
