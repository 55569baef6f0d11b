import pytest
from pyspark.sql import functions as F

from lakewarden.operators.merge import SchemaMismatch
from lakewarden.operators.writes import (
    append_batches,
    append_evolve,
    create_table,
    overwrite_table,
    replace_table,
    save_or_merge,
)
from lakewarden.session import count_data_files
from lakewarden.operators.layout import rebalance
from lakewarden.sources.tables import open_table, table_exists
from tests.helpers import rows


def test_append_adds_new_columns_null_in_old_rows(spark, workdir):
    path = workdir + "/t"
    append_evolve(spark, spark.createDataFrame([(1, "a")], "id long, v string"), path)
    added = append_evolve(spark, spark.createDataFrame([(2, "b", "r")], "id long, v string, rule string"), path)
    assert added == ["rule"]
    got = open_table(spark, path, merge_schema=True).select("id", "v", "rule")
    assert rows(got) == rows([(1, "a", None), (2, "b", "r")])


def test_conflicting_type_fails_before_any_write(spark, workdir):
    path = workdir + "/t"
    append_evolve(spark, spark.createDataFrame([(1, "a")], "id long, v string"), path)
    with pytest.raises(SchemaMismatch):
        append_evolve(spark, spark.createDataFrame([("x", "b")], "id string, v string"), path)
    assert rows(open_table(spark, path)) == rows([(1, "a")])


def test_many_batches_are_appended_whole_in_few_writes(spark, workdir):
    path = workdir + "/t"
    old = [spark.createDataFrame([(i, "a"), (i, "a")], "id long, v string") for i in range(20)]
    new = [spark.createDataFrame([(i, "b", "r")], "id long, v string, rule string") for i in range(20, 40)]
    assert append_batches(spark, iter(old + new + old[:1]), path, partitions=1) == ["id", "v", "rule"]
    got = open_table(spark, path, merge_schema=True).select("id", "v", "rule")
    assert rows(got) == rows([(i, "a", None) for i in [0, *range(20)] for _ in "ab"] + [(i, "b", "r") for i in range(20, 40)])
    assert count_data_files(spark, path) == 3


def test_a_conflicting_batch_stops_after_those_before_it(spark, workdir):
    path = workdir + "/t"
    batches = [spark.createDataFrame([(i, "a")], "id long, v string") for i in (1, 2)]
    with pytest.raises(SchemaMismatch):
        append_batches(spark, [*batches, spark.createDataFrame([("x",)], "id string"), *batches], path)
    assert rows(open_table(spark, path)) == rows([(1, "a"), (2, "a")])


def test_overwrite_refuses_changed_schema_and_keeps_table(spark, workdir):
    path = workdir + "/t"
    create_table(spark.createDataFrame([(1, "a")], "id long, v string"), path)
    new = spark.createDataFrame([(2, "b", 1.0)], "`Event Id` long, v string, w double")
    with pytest.raises(SchemaMismatch):
        overwrite_table(spark, new, path)
    assert rows(open_table(spark, path)) == rows([(1, "a")])
    overwrite_table(spark, new, path, overwrite_schema=True)
    assert open_table(spark, path).columns == ["Event_Id", "v", "w"]


def test_failed_replacement_leaves_old_contents_readable(spark, workdir):
    path = workdir + "/t"
    create_table(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), path)
    current = open_table(spark, path)
    broken = current.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        replace_table(spark, broken, path)
    assert rows(open_table(spark, path)) == rows([(1, "a"), (2, "b")])


def test_replacement_may_read_the_table_it_replaces(spark, workdir):
    path = workdir + "/t"
    create_table(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), path)
    replace_table(spark, open_table(spark, path).where("id = 2"), path)
    assert rows(open_table(spark, path)) == rows([(2, "b")])


def test_save_or_merge_creates_then_merges_on_cleaned_key(spark, workdir):
    path = workdir + "/t"
    first = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b")], "`Event Id` long, `Msg (text)` string")
    assert save_or_merge(spark, first, path, keys=["Event Id"])["status"] == "created"
    assert rows(open_table(spark, path)) == rows([(1, "a"), (1, "a2"), (2, "b")])
    second = spark.createDataFrame([(1, "x"), (3, "y")], "`Event Id` long, `Msg (text)` string")
    assert save_or_merge(spark, second, path, keys=["Event Id"])["status"] == "merged"
    got = open_table(spark, path)
    assert got.columns == ["Event_Id", "Msg_text"]
    assert rows(got) == rows([(1, "x"), (1, "x"), (2, "b"), (3, "y")])


def test_rebalance_writes_at_most_n_non_empty_files(spark, workdir):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    path = workdir + "/t"
    rebalance(df, 6).write.parquet(path)
    assert count_data_files(spark, path) == 6
    assert {r[0] for r in spark.read.parquet(path).groupBy(F.spark_partition_id()).count().select("count").collect()}
    assert table_exists(spark, path)
