"""Read ``.xlsx`` workbooks in parallel: one workbook per task, decoded on executors.

Spark has no Excel source, so the job reads the workbooks with the
``binaryFile`` source, deals them out one to a partition and decodes each in
``mapInPandas``.  Only the first worksheet is read; its first row is
the header.  Values leave Python as text and are cast to the caller's schema
by Spark, so all typing stays JVM-side.

An ``.xlsx`` file is a zip of XML parts; we read the workbook part to find the
first sheet, the shared-string table, and the sheet's cells.  Cells that a style
shows as a date hold a day number; they are read as date and time text.  Legacy binary
``.xls`` is not supported.
"""

from __future__ import annotations

import datetime
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The decoder runs in Python workers, which may not have this package
# installed; shipping this module's functions by value makes them
# self-contained.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_WHOLE_FLOAT = re.compile(r"^(-?\d+)\.0+$")
# Numbers of the built-in formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}
# What a number format may hold besides its pattern: quoted text, escaped characters, colours and locales.
_NOT_PATTERN = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Indexes of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for f in styles.iterfind("m:numFmts/m:numFmt", _NS):
        if re.search("[dmyhs]", _NOT_PATTERN.sub("", f.get("formatCode", "")).lower()):
            dates.add(int(f.get("numFmtId")))
    return {str(i) for i, x in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)) if int(x.get("numFmtId", 0)) in dates}


def _first_day(zf: zipfile.ZipFile) -> datetime.datetime:
    """The day that number 0 stands for in this workbook."""
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return datetime.datetime(1904, 1, 1) if from_1904 else datetime.datetime(1899, 12, 30)


def decode_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet as lists of text (None for empty cells)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    date_styles, first_day = _date_styles(zf), _first_day(zf)
    rows: list[list[str | None]] = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        values: dict[int, str | None] = {}
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                val = _text_of(node) if node is not None else None
            else:
                v = c.find("m:v", _NS)
                raw = v.text if v is not None else None
                if raw is None:
                    val = None
                elif kind == "s":
                    val = shared[int(raw)]
                elif kind == "n" and c.get("s") in date_styles:
                    # Day numbers are doubles, exact to about a microsecond; stored times have milliseconds.
                    val = str(first_day + datetime.timedelta(milliseconds=round(float(raw) * 86_400_000)))
                elif kind == "n":
                    w = _WHOLE_FLOAT.match(raw)
                    val = w.group(1) if w else raw
                elif kind == "b":
                    val = "true" if raw == "1" else "false"
                else:
                    val = raw
            values[col] = val
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _decoder(field_names: list[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = decode_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                index = {name: i for i, name in enumerate(header)}
                out = {name: [] for name in field_names}
                for r in rows[1:]:
                    for name in field_names:
                        i = index.get(name)
                        out[name].append(r[i] if i is not None and i < len(r) else None)
                yield pd.DataFrame(out, columns=field_names, dtype=object)

    return decode


def scan_excel(
    spark: SparkSession, paths, schema, time_zone: str = "UTC",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
) -> DataFrame:
    """Rows of the first worksheet of every workbook, cast to ``schema`` by name.

    Columns missing from a sheet read as NULL; extra sheet columns are ignored.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    # Numbering takes the names alone, without reading a workbook.
    numbers = files.select("path", (F.row_number().over(Window.orderBy("path")) - 1).alias("number"))
    files = files.join(numbers, "path").repartitionById(max(1, numbers.count()), F.col("number")).select("content")
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = files.mapInPandas(_decoder(names), text_schema)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            v = F.try_to_timestamp(F.concat(c, F.lit(" " + time_zone)), F.lit(timestamp_format + " VV"))
        else:
            v = c.try_cast(f.dataType) if hasattr(c, "try_cast") else c.cast(f.dataType)
        cols.append(v.alias(f.name))
    return raw.select(*cols)
