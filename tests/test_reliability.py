"""Input is never skipped, and a failed write never costs the old table."""

import os
import time

import pytest
from pyspark.sql import functions as F

from lakewarden.operators import writes
from lakewarden.plans import jobs
from lakewarden.streaming.records import ENVELOPE_SCHEMA, explode_records
from tests.helpers import rows


def test_stream_reads_a_folder_of_files_and_old_files(spark, data_root, workdir):
    envelopes = spark.read.parquet(f"{data_root}/sf0.001/hub_envelopes.parquet")
    envelopes.repartition(3).write.parquet(f"{workdir}/hub_envelopes.parquet")
    parts = [f.path for f in os.scandir(f"{workdir}/hub_envelopes.parquet") if f.name.startswith("part-")]
    old = time.time() - 10 * 86400
    os.utime(parts[0], (old, old))
    assert len(parts) == 3
    assert rows(jobs.ingest_alert_stream(spark, workdir)) == rows(jobs.ingest_alert_stream(spark, f"{data_root}/sf0.001"))


def test_good_records_survive_a_bad_element(spark):
    body = '{"records":[{"Type":"A"},5,{"Type":"B"}]}'  # made up for the test
    envelope = spark.createDataFrame([tuple(body if f.name == "body" else None for f in ENVELOPE_SCHEMA)], ENVELOPE_SCHEMA)
    assert sorted(r.Type for r in explode_records(envelope).collect()) == ["A", "B"]


@pytest.mark.parametrize("step", ["write", "switch"])
def test_failed_replacement_keeps_the_old_rows(spark, workdir, monkeypatch, step):
    path = f"{workdir}/table"
    writes.create_table(spark.range(3), path)
    batch = spark.range(5)
    if step == "write":
        batch = batch.select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    else:
        real = writes.hadoop_path

        class Broken:
            def __init__(self, fs):
                self.fs = fs

            def __getattr__(self, name):
                return getattr(self.fs, name)

            def rename(self, source, target):
                return "-new-" not in source.getName() and self.fs.rename(source, target)

        monkeypatch.setattr(writes, "hadoop_path", lambda s, p: (Broken(real(s, p)[0]), real(s, p)[1]))
    with pytest.raises(Exception):
        writes.replace_table(spark, batch, path)
    assert spark.read.parquet(path).count() == 3


def test_replacement_may_read_the_table_and_spreads_its_files(spark, workdir):
    path = f"{workdir}/table"
    writes.create_table(spark.range(60), path)
    writes.replace_table(spark, spark.read.parquet(path).where("id >= 10"), path, partitions=6)
    assert spark.read.parquet(path).count() == 50
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 6


def test_long_chain_is_one_component(spark):
    from lakewarden.operators.components import connected_components

    edges = spark.range(1, 301).select(F.col("id").alias("hi"), (F.col("id") - 1).alias("lo"))
    found = connected_components(edges)
    assert found.count() == 301 and found.where("root <> 0").count() == 0
