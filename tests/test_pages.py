"""Numbered pages.  Rows are made up for the test."""

import random

from pyspark.sql import functions as F

from lakewarden.operators import pages


def test_pages_tile_the_table_in_order_and_open_alone(spark, workdir, monkeypatch):
    monkeypatch.setattr(pages, "PAGE_ROWS", 7)
    monkeypatch.setattr(pages, "BOOK_PAGES", 5)
    rnd = random.Random(6)
    rows = [(rnd.choice([None, *range(30)]), rnd.choice([None, 1, 2, 3]), rnd.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "t long, id long, v long")
    pages.write_pages(spark, df, f"{workdir}/pages", ["t", "id"])
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)
    want, got = sorted(rows, key=key), []
    for page in range(1, 73):
        opened = pages.open_page(spark, f"{workdir}/pages", page)
        found = [tuple(r) for r in opened.collect()]
        assert len(found) == (7 if page < 72 else 500 % 7)
        assert len(opened.select(F.input_file_name()).distinct().collect()) == 1
        got += found
        if page == 40:
            plan = opened._jdf.queryExecution().executedPlan().toString()
            assert "PartitionFilters: [isnotnull(book" in plan
    assert list(map(key, got)) == list(map(key, want)) and sorted(map(str, got)) == sorted(map(str, want))
    index = {r.page: r for r in pages.page_index(spark.read.parquet(f"{workdir}/pages"), ["t", "id"]).collect()}
    assert len(index) == 72 and (index[2].first_t, index[2].first_id) == want[7][:2] and (index[72].last_t, index[72].last_id) == want[-1][:2]


def test_an_empty_table_has_no_pages(spark, workdir):
    df = spark.createDataFrame([], "t long, id long")
    pages.write_pages(spark, df, f"{workdir}/pages", ["t"])
    schema = "t long, id long, position long, page long, book int"
    assert pages.page_index(spark.read.schema(schema).parquet(f"{workdir}/pages"), ["t"]).count() == 0
