"""Merges that rewrite only the touched parts of a table.  Small rows are made up for the tests."""

from pyspark.sql import functions as F
from lakewarden.plans import jobs, syslog, threat_intel
from lakewarden.session import hadoop_path
from tests.helpers import rows


def files(spark, path):
    fs, p = hadoop_path(spark, path)
    found, it = {}, fs.listFiles(p, True)
    while it.hasNext():
        f = it.next()
        if f.getPath().getName().startswith("part-"):
            found.setdefault(f.getPath().getParent().getName(), set()).add((f.getPath().getName(), f.getModificationTime()))
    return found


def test_deliveries_merged_by_part_equal_the_whole_load(spark, data_root, workdir):
    lines = spark.read.parquet(f"{data_root}/odd/syslog_lines.parquet")
    log = syslog.merge_deliveries(spark, lines, f"{workdir}/syslog")
    want = jobs.ingest_syslog(spark, f"{data_root}/odd")
    table = spark.read.parquet(f"{workdir}/syslog")
    assert rows(table.select(*want.columns)) == rows(want)
    assert log.select(F.sum("inserted")).first()[0] == want.count()


def test_daily_loads_end_as_one_load_of_everything(spark, data_root, workdir):
    week = F.col("fetched_at") < "2024-03-06"
    calls, docs = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet").where(week) for t in ("misp_feed_lists", "misp_event_docs"))
    log = threat_intel.daily_loads(spark, calls, docs, workdir, parts=2)
    want = threat_intel.ingest_events(spark, docs, f"{workdir}/once") | {"feeds": threat_intel.ingest_feeds(spark, calls, f"{workdir}/once/feeds")}
    last = {r.table_name: r.rows_after for r in log.orderBy("load_date").collect()}
    for name, expected in want.items():
        assert rows(spark.read.parquet(f"{workdir}/{name}").select(*expected.columns)) == rows(expected)
        assert last[name] == expected.count()
    assert log.count() == 5 * log.select("load_date").distinct().count() >= 20
    assert log.where("updated > 0").count() > 0
