"""Pick a reader from a file's suffix.

A file whose name starts with ``_`` or ``.`` is skipped (markers such as
``_SUCCESS`` and hidden files).  Otherwise the suffix after the last dot,
compared without case, picks the reader; a compression suffix is looked past,
so ``a.csv.gz`` reads as CSV with gzip.  Anything else is unsupported.

The rule exists twice on purpose: as Column expressions, to classify a whole
listing of landed files on the executors, and as plain Python, to group a
caller's own list of paths before reading them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Compression suffixes that are looked past.
COMPRESSIONS = ("gz", "bz2", "xz", "zst", "lz4", "snappy", "deflate")
# Those that no text reader can decode; it would take the packed bytes for text.
UNREADABLE_COMPRESSIONS = ("xz",)

# File suffix -> reader format.
SUFFIX_FORMATS = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "txt": "text",
    "parquet": "parquet",
    "orc": "orc",
    "avro": "avro",
    "xml": "xml",
    "delta": "delta",
    "xlsx": "excel",
}

SKIPPED = "skipped"
UNSUPPORTED = "unsupported"


class UnsupportedFormat(ValueError):
    """A file's suffix names no reader."""


def detect_format(path: str) -> tuple[str, str | None]:
    """(format, compression) for one path."""
    name = path.rsplit("/", 1)[-1]
    if name.startswith(("_", ".")):
        return SKIPPED, None
    compression = None
    base = name
    if "." in base:
        last = base.rsplit(".", 1)[1].lower()
        if last in COMPRESSIONS:
            compression = last
            base = base.rsplit(".", 1)[0]
    if "." not in base:
        return UNSUPPORTED, compression
    suffix = base.rsplit(".", 1)[1].lower()
    return SUFFIX_FORMATS.get(suffix, UNSUPPORTED), compression


def format_columns(path: Column) -> tuple[Column, Column]:
    """(format, compression) Column expressions for a column of paths."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    last = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    has_dot = name.contains(".")
    compressed = has_dot & last.isin(*COMPRESSIONS)
    compression = F.when(compressed, last)
    base = F.when(compressed, F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)
    suffix = F.lower(F.regexp_extract(base, r"\.([^.]*)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in SUFFIX_FORMATS.items() for x in kv])
    fmt = (
        F.when(name.startswith("_") | name.startswith("."), F.lit(SKIPPED))
        .when(~base.contains("."), F.lit(UNSUPPORTED))
        .otherwise(F.coalesce(mapping[suffix], F.lit(UNSUPPORTED)))
    )
    compression = F.when(fmt != SKIPPED, compression)
    return fmt, compression


def classify_landed_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``format`` and ``compression`` to a listing of landed files."""
    fmt, comp = format_columns(F.col(path_col))
    return files.withColumn("format", fmt).withColumn("compression", comp)


def split_readable(paths: Iterable[str]) -> tuple[list[str], list[str]]:
    """(paths with a reader, paths without one); skipped files are in neither list."""
    readable, unsupported = [], []
    for p in paths:
        fmt, compression = detect_format(p)
        if fmt == UNSUPPORTED or (fmt != SKIPPED and compression in UNREADABLE_COMPRESSIONS):
            unsupported.append(p)
        elif fmt != SKIPPED:
            readable.append(p)
    return readable, unsupported


def group_by_format(paths: Iterable[str]) -> dict[str, list[str]]:
    """Group paths by reader format; raise on unsupported ones, drop skipped ones."""
    readable, unsupported = split_readable(paths)
    if unsupported:
        raise UnsupportedFormat(f"no reader for {unsupported}")
    groups: dict[str, list[str]] = defaultdict(list)
    for p in readable:
        groups[detect_format(p)[0]].append(p)
    return dict(groups)


def read_by_extension(
    spark: SparkSession, paths: Iterable[str], schema=None, options: dict[str, dict] | None = None
) -> DataFrame:
    """Read files of one or several formats into one DataFrame (by column name).

    ``options`` holds reader arguments by format, such as ``{"xml": {"row_tag": "line"}}``.
    """
    from lakewarden.sources import readers

    groups = group_by_format(paths)
    if not groups:
        raise UnsupportedFormat("no readable files")
    options = options or {}
    frames = [readers.read(spark, fmt, files, schema=schema, **options.get(fmt, {})) for fmt, files in groups.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_with_rejects(spark: SparkSession, paths: Iterable[str], schema: str, options: dict[str, dict] | None = None) -> DataFrame:
    """Read CSV and JSON-lines files with ``file_name`` and, for lines that do not fit the schema, ``raw_line``.

    Store the result before selecting from it: Spark tells broken lines only while it reads all columns.
    """
    from lakewarden.sources import readers

    options = options or {}
    frames = [
        readers.read(spark, fmt, files, schema=f"{schema}, _corrupt_record string", **options.get(fmt, {}))
        .withColumns({"file_name": F.col("_metadata.file_name"), "raw_line": F.col("_corrupt_record")}).drop("_corrupt_record")
        for fmt, files in group_by_format(paths).items()
    ]
    return reduce(DataFrame.unionByName, frames)
