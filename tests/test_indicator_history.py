"""Indicator history, blocklist changes, feed overlap and own addresses, worked out by hand on made-up responses."""

import datetime
import json

from pyspark.sql import functions as F

from lakewarden.operators.writes import create_table
from lakewarden.plans import threat_intel as ti
from tests.helpers import rows


def _events(spark, fetches):
    """Usable responses from (day, hour, attributes); an attribute is (id, value, to_ids)."""
    docs = []
    for n, (day, hour, attributes) in enumerate(fetches):
        listed = [{"id": i, "event_id": "1", "type": "ip-src", "value": v, "to_ids": f} for i, v, f in attributes]
        body = json.dumps({"Event": {"id": "1", "Attribute": listed}})
        docs.append((n, datetime.datetime(2024, 3, day, hour), 1, "events/view/1", 200, body))
    return ti.usable_events(spark.createDataFrame(
        docs, "fetch_id long, fetched_at timestamp, requested_event_id long, request_uri string, status_code int, body string"
    ))


FETCHES = [
    (1, 1, [("7", "10.0.0.1", True), ("8", "10.0.0.1 ", True)]),
    (1, 5, [("7", "10.0.0.1", True)]),
    (2, 1, [("7", "10.0.0.1", False), ("8", "10.0.0.2", True)]),
    (2, 1, [("7", "10.0.0.1", False), ("7", "10.0.0.3", True)]),
    (3, 1, [("7", "10.0.0.4", True)]),
    (3, 2, [("7", "10.0.0.3", True)]),
]


def test_history_has_one_row_per_unbroken_state(spark):
    found = ti.indicator_history(_events(spark, FETCHES)).orderBy("attribute_id", "valid_from").collect()
    day = lambda d, h: datetime.datetime(2024, 3, d, h)
    assert [(r.attribute_id, r.valid_from, r.valid_to, r.attribute_value) for r in found] == [
        ("7", day(1, 1), day(2, 1), "10.0.0.1"), ("7", day(2, 1), day(3, 1), "10.0.0.3"),
        ("7", day(3, 1), day(3, 2), "10.0.0.4"), ("7", day(3, 2), None, "10.0.0.3"),
        ("8", day(1, 1), day(2, 1), "10.0.0.1 "), ("8", day(2, 1), None, "10.0.0.2"),
    ]


def test_latest_states_are_the_attributes_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/misp_event_docs.parquet")
    events = ti.usable_events(docs)
    latest = ti.indicator_history(events).where("valid_to IS NULL").select(*ti.ATTRIBUTE_COLUMNS)
    assert rows(latest) == rows(ti.attributes_table(events))


def test_blocklist_ignores_what_is_undone_within_a_day(spark):
    found = ti.blocklist_changes(ti.indicator_history(_events(spark, FETCHES))).collect()
    assert {(r.day.day, r.ip, r.change, r.indicators) for r in found} == {
        (1, "10.0.0.1", "add", 2), (2, "10.0.0.1", "remove", 0), (2, "10.0.0.2", "add", 1), (2, "10.0.0.3", "add", 1),
    }


def test_own_addresses_lose_their_flag(spark, workdir):
    table = ti.attributes_table(_events(spark, [(1, 1, [("1", " 10.0.0.1", True), ("2", "10.0.0.2", True), ("3", None, True)])]))
    create_table(table, f"{workdir}/attributes")
    own = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1 ",), (None,), ("",)], "ip string")
    for _ in range(2):
        found = ti.unflag_addresses(spark, f"{workdir}/attributes", own)
        expected = table.withColumn("attribute_to_ids", F.col("attribute_id") != "1")
        assert rows(found.select(*table.columns)) == rows(expected)


def test_feed_overlap_counts_common_indicators(spark):
    feeds = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    events = spark.createDataFrame([("a", ["1", "2", "2"]), ("b", ["2", "9"]), ("c", ["3"]), ("d", None)], "id string, feed_id array<string>")
    attributes = spark.createDataFrame(
        [("a", "url", "X", False), ("b", "url", " x", None), ("b", "url", "y", None), ("b", "url", "z", True), ("c", "md5", "y", None), ("a", None, "n", None)],
        "attribute_event_id string, attribute_type string, attribute_value string, attribute_deleted boolean",
    )
    assert [tuple(r) for r in ti.feed_overlap(feeds, events, attributes).collect()] == [("1", "2", 2, 2, 3, 1.0)]
