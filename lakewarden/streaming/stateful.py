"""Stateful streaming jobs over the alert stream.

* ``start_window_counts``: record counts and distinct source IPs per record
  type in 15-minute windows of generation time.  No watermark: a late record
  still updates its own window.  Updated windows are merged into a keyed table
  after each micro-batch (replayed batches merge to the same values).
* ``start_dedup_ingest``: drops repeated deliveries of a message, identified by
  (partition, sequenceNumber); the seen ids live in the state store and so
  survive restarts.
* ``start_indicator_latest``: keeps one row per external indicator id holding
  its latest record; each micro-batch's changed keys are merged into a table.

Stateful queries should run with the RocksDB state store, which keeps state on
local disk with only changes written to the checkpoint; ``use_rocksdb_state``
sets it for the session before a query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewarden.operators.merge import upsert
from lakewarden.operators.writes import create_table, replace_table
from lakewarden.sources.tables import open_table, table_exists
from lakewarden.streaming.records import explode_records

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def merge_into_table(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> None:
    """Upsert a micro-batch (one row per key) into a keyed table, creating it first."""
    if not table_exists(spark, path):
        create_table(batch, path)
        return
    target = open_table(spark, path)
    replace_table(spark, upsert(target, batch, keys), path)


def window_counts(records: DataFrame, minutes: int = 15) -> DataFrame:
    """Streaming aggregation: per (window, table_name) records and the set of source IPs."""
    r = records.where(F.col("TimeGenerated").isNotNull())
    return r.groupBy(F.window("TimeGenerated", f"{minutes} minutes").alias("w"), "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.collect_set("NetworkSourceIP").alias("ips"),
    )


def start_window_counts(
    spark: SparkSession, envelopes: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the window-count table at ``table_path`` up to date."""
    agg = window_counts(explode_records(envelopes))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "table_name",
            "records", F.size("ips").cast("long").alias("distinct_ips"),
        )
        merge_into_table(batch.sparkSession, rows, table_path, ["window_start", "table_name"])

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def dedup_records(envelopes: DataFrame) -> DataFrame:
    """Records of the first arrival of each message (partition, sequenceNumber)."""
    first = envelopes.dropDuplicates(["partition", "sequenceNumber"])
    return explode_records(first, with_index=True).select(
        "partition", "sequenceNumber", "record_index", "table_name", "Type", "TimeGenerated",
        "NetworkSourceIP", "ExternalIndicatorId",
    )


def start_dedup_ingest(
    envelopes: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    w = (
        dedup_records(envelopes).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(table_path)


INDICATOR_COLUMNS = [
    "ExternalIndicatorId", "TimeGenerated", "Active", "ConfidenceScore", "ThreatType",
    "NetworkSourceIP", "DomainName", "FileHashValue", "Url",
]


def indicator_latest(records: DataFrame) -> DataFrame:
    """Per external indicator id, the record with the greatest (time, enqueued, partition, sequence)."""
    r = records.where(
        (F.col("table_name") == "ThreatIntelligenceIndicator") & F.col("ExternalIndicatorId").isNotNull()
    )
    order = F.struct(
        F.col("TimeGenerated").alias("t"), F.col("enqueuedTime").alias("q"),
        F.col("partition").alias("p"), F.col("sequenceNumber").cast("decimal(38,0)").alias("s"),
    )
    row = F.struct(*[F.col(c) for c in INDICATOR_COLUMNS[1:]])
    return r.groupBy("ExternalIndicatorId").agg(F.max(F.struct(order.alias("o"), row.alias("r"))).alias("m")).select(
        "ExternalIndicatorId", *[F.col(f"m.r.{c}").alias(c) for c in INDICATOR_COLUMNS[1:]]
    )


def start_indicator_latest(
    spark: SparkSession, envelopes: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    agg = indicator_latest(explode_records(envelopes))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(batch.sparkSession, batch, table_path, ["ExternalIndicatorId"])

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
