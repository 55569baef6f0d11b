import gzip
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from lakewarden.plans.syslog import load_landed_files
from lakewarden.sources.excel import scan_excel
from lakewarden.sources.formats import (
    UnsupportedFormat,
    classify_landed_files,
    detect_format,
    group_by_format,
    read_by_extension,
)
from lakewarden.sources.tables import open_table

CASES = {
    "/d/a.csv": ("csv", None),
    "/d/a.CSV": ("csv", None),
    "/d/a.csv.gz": ("csv", "gz"),
    "/d/a.CSV.BZ2": ("csv", "bz2"),
    "/d/a.jsonl": ("json", None),
    "/d/a.json": ("json", None),
    "/d/a.txt": ("text", None),
    "/d/a.Parquet": ("parquet", None),
    "/d/a.orc": ("orc", None),
    "/d/a.avro": ("avro", None),
    "/d/a.xml": ("xml", None),
    "/d/a.delta": ("delta", None),
    "/d/a.xlsx": ("excel", None),
    "/d/a.xls": ("unsupported", None),
    "/d/a.pdf": ("unsupported", None),
    "/d/a.log": ("unsupported", None),
    "/d/a.tmp": ("unsupported", None),
    "/d/noext": ("unsupported", None),
    "/d/a.gz": ("unsupported", "gz"),
    "/d/_SUCCESS": ("skipped", None),
    "/d/.hidden.csv": ("skipped", None),
    "/d/my file (1).csv": ("csv", None),
}


def test_python_rule():
    for path, expected in CASES.items():
        assert detect_format(path) == expected, path


def test_column_rule_matches_python_rule(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(CASES)], "file_id long, path string")
    got = {r.path: (r.format, r.compression) for r in classify_landed_files(df).collect()}
    assert got == CASES


def test_grouping_refuses_unsupported_and_drops_skipped():
    assert group_by_format(["/a.csv", "/_SUCCESS", "/b.CSV"]) == {"csv": ["/a.csv", "/b.CSV"]}
    with pytest.raises(UnsupportedFormat):
        group_by_format(["/a.csv", "/a.pdf"])


def test_read_mixed_formats_including_compressed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,msg\n1,x\n")
    with gzip.open(tmp_path / "b.csv.gz", "wt") as fh:
        fh.write("id,msg\n2,y\n")
    (tmp_path / "c.jsonl").write_text('{"id": 3, "msg": "z"}\n')
    paths = [str(tmp_path / n) for n in ("a.csv", "b.csv.gz", "c.jsonl")]
    df = read_by_extension(spark, paths, schema="id long, msg string")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_packed_text_that_no_reader_decodes_is_refused():
    with pytest.raises(UnsupportedFormat):
        group_by_format(["/a.csv.xz"])


def _workbook(path, rows, styles):
    """A small workbook; each cell is (text or number, style index or None)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def cell(value, style):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c s="{style or 0}"><v>{value}</v></c>'

    sheet = "".join("<row>" + "".join(cell(*c) for c in row) + "</row>" for row in rows)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="r1" Type="t" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f"<styleSheet {ns}>{styles}</styleSheet>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")


STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/><numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def test_workbooks_take_one_task_each_and_date_cells_are_times(spark, tmp_path):
    head = [("id", None), ("at", None), ("n", None)]
    for i in range(12):
        _workbook(tmp_path / f"{i}.xlsx", [head, [(i, None), (45352.5, 1 + i % 2), (7, 3)]], STYLES)
    df = scan_excel(spark, str(tmp_path), "id long, at timestamp, n long")
    got = df.select("id", F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd HH:mm").alias("at"), "n", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.id, r.at, r.n) for r in got) == [(i, "2024-03-01 12:00", 7) for i in range(12)]
    assert len({r.task for r in got}) == 12


def test_a_mixed_delivery_loads_like_one_format(spark, tmp_path):
    # Made-up log lines, delivered once as CSV and once as three formats.
    names = ["EventId", "Host_Name", "Syslog_Message"]
    data = [(1, "a", "one"), (2, "b", "two"), (3, "c", "three")]
    text = lambda rows: "\n".join([",".join(names), *(",".join(map(str, r)) for r in rows)]) + "\n"
    (tmp_path / "all.csv").write_text(text(data))
    (tmp_path / "part.csv").write_text(text(data[:1]))
    (tmp_path / "part.jsonl").write_text(json.dumps(dict(zip(names, data[1]))) + "\n")
    _workbook(tmp_path / "part.xlsx", [[(n, None) for n in names], [(v, None) for v in data[2]]], "")
    schema = "EventId long, Host_Name string, Syslog_Message string"
    load_landed_files(spark, [f"{tmp_path}/all.csv"], f"{tmp_path}/one", schema)
    load_landed_files(spark, [f"{tmp_path}/part.{s}" for s in ("csv", "jsonl", "xlsx")], f"{tmp_path}/mixed", schema)
    one, mixed = (sorted(map(tuple, open_table(spark, f"{tmp_path}/{t}").collect())) for t in ("one", "mixed"))
    assert one == mixed == data
