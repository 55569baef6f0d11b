"""Chains from flagged addresses, traffic before listing, and exported events.  Small rows are made up for the tests."""

import datetime
import random

from lakewarden.plans import jobs, reach, threat_intel
from tests.helpers import rows


def test_reach_equals_following_every_connection_in_time_order(spark):
    rnd = random.Random(8)
    at = lambda n: datetime.datetime(2024, 3, 1, n // 60, n % 60)
    links = [(f"h{rnd.randint(0, 40)}", f"h{rnd.randint(0, 40)}", at(rnd.randint(0, 90))) for _ in range(90)]
    flagged = {"h0", "h1", "h99"}
    known, changed = {}, True
    while changed:
        changed = False
        for src, dst, t in links:
            if dst not in flagged and (src in flagged or known.get(src, at(1000)) <= t) and t < known.get(dst, at(1000)):
                known[dst], changed = t, True
    direct = lambda a: min((t for src, dst, t in links if src in flagged and dst == a), default=None)
    found = reach.reached_addresses(
        spark.createDataFrame(links, "src string, dst string, at timestamp"), spark.createDataFrame([(f,) for f in flagged], "value string")
    )
    assert {tuple(r) for r in found.select("address", "reached_at", "direct_at").collect()} == {(a, t, direct(a)) for a, t in known.items()}
    assert len(known) > len([a for a in known if direct(a)])


def test_connections_follow_the_direction_of_each_message(spark):
    at = datetime.datetime(2024, 3, 1)
    messages = ["ACCEPT IN=a SRC=10.0.0.1 DST=10.0.0.2 x", "DROP IN=a SRC=10.0.0.3 DST=10.0.0.4", "login from 10.0.0.5 and 10.0.0.6", "ACCEPT SRC= DST=1.1.1.1", None]
    lines = spark.createDataFrame([(m, " Host-IP", at) for m in messages], "Syslog_Message string, Host_IP string, TimeGenerated_UTC timestamp")
    assert {(r.src, r.dst) for r in reach.connections(lines).collect()} == {("10.0.0.1", "10.0.0.2"), ("10.0.0.5", "host-ip"), ("10.0.0.6", "host-ip")}


def test_traffic_before_listing_starts_where_the_last_listing_ended(spark):
    day = lambda d: datetime.date(2024, 3, d)
    changes = spark.createDataFrame([(day(3), "a", "add"), (day(5), "a", "remove"), (day(8), "a", "add"), (day(1), "b", "add")], "day date, ip string, change string")
    at = lambda d, s=0: datetime.datetime(2024, 3, d, 0, 0, s)
    lines = [("a", at(1), "H "), ("a", at(3, 9), "h"), ("a", at(4), "x"), ("a", at(5, 1), "x"), ("a", at(6), None), ("a", at(8, 59), "y"), ("a", at(9), "y"), ("b", at(2), "y"), ("a", None, "y")]
    found = threat_intel.traffic_before_listing(changes, spark.createDataFrame(lines, "ip string, TimeGenerated_UTC timestamp, Host_Name string"))
    assert sorted(tuple(r) for r in found.collect()) == [(day(3), "a", 2, 1, at(1), at(3, 9)), (day(8), "a", 2, 1, at(6), at(8, 59))]


def test_exported_events_load_back_as_they_were(spark, data_root):
    folder = f"{data_root}/odd"
    exported = jobs.export_events(spark, folder)
    docs = exported.selectExpr("1L AS fetch_id", "current_timestamp() AS fetched_at", "200 AS status_code", "body")
    events = threat_intel.usable_events(docs)
    assert rows(threat_intel.events_table(events)) == rows(jobs.events_table(spark, folder))
    stored = jobs.attributes_table(spark, folder)
    kept = stored.join(exported.selectExpr("event_id AS attribute_event_id"), "attribute_event_id", "left_semi").select(*stored.columns)
    assert rows(threat_intel.attributes_table(events)) == rows(kept)
    assert exported.selectExpr("sum(attributes)").first()[0] == kept.count()
