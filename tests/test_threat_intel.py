import datetime
import json

from pyspark.sql import functions as F

from lakewarden.operators.asof import asof_latest
from lakewarden.operators.components import event_clusters
from lakewarden.plans import threat_intel as ti
from tests.helpers import rows

UTC = datetime.timezone.utc
DOCS = "fetch_id long, fetched_at timestamp, requested_event_id long, request_uri string, status_code int, body string"


def _event(eid, ts, org="1", attrs=(), feed=None, published=False):
    # Made-up threat-intel event documents for the tests.
    ev = {"id": eid, "org_id": org, "orgc_id": org, "timestamp": ts, "info": f"event {eid}", "published": published,
          "Org": {"id": org, "name": f"org {org}", "uuid": "u", "local": False},
          "Orgc": {"id": org, "name": f"creator {org}", "uuid": "c", "local": True},
          "Attribute": [dict(a) for a in attrs]}
    if feed is not None:
        ev["Feed"] = feed
    return json.dumps({"Event": ev})


def _attr(aid, value, to_ids=True, deleted=False, typ="ip-src", eid="1"):
    return {"id": aid, "type": typ, "category": "Network activity", "to_ids": to_ids, "deleted": deleted,
            "event_id": eid, "value": value, "timestamp": "1709251626"}


def _at(h):
    return datetime.datetime(2024, 3, 1, h, tzinfo=UTC)


def _docs(spark):
    data = [
        (1, _at(1), 10, "events/view/10", 200, _event("10", "100", attrs=[_attr("1", "1.1.1.1")], feed=[])),
        (2, _at(2), 10, "events/view/10", 200, _event("10", 200, attrs=[_attr("1", "1.1.1.1", deleted=True), _attr("2", "2.2.2.2")],
                                                       feed=[{"id": "7", "name": "f"}], published=True)),
        (3, _at(3), 11, "events/view/11", 200, _event("11", "5", attrs=[])),
        (4, _at(4), 12, "events/view/12", 404, '{"name": "Invalid event"}'),
        (5, _at(5), 13, "events/view/13", 200, '{"Event": {"id": "13", "info": "trunc'),
        (6, _at(6), 14, "events/view/14", 500, None),
        (7, _at(7), 15, "events/view/15", 200, '{"other": 1}'),
        (8, _at(8), 16, "events/view/16", 200, ""),
        (9, _at(9), 17, "events/view/17", 200, "[1, 2]"),
    ]
    return spark.createDataFrame(data, DOCS)


def test_lists_keep_their_objects_beside_other_elements(spark):
    event = json.loads(_event("10", "1", attrs=[_attr("1", "a")], feed=[{"id": "7"}]))
    event["Event"]["Attribute"] = ["broken", _attr("1", "a"), None, 5, _attr("2", "b", typ=3)]
    event["Event"]["Feed"] = [{"id": 7, "event_uuids": ["u"]}, [1]]
    docs = spark.createDataFrame([(1, _at(1), 10, "events/view/10", 200, json.dumps(event))], DOCS)
    events = ti.usable_events(docs)
    assert sorted((r.attribute_id, r.attribute_type) for r in ti.attributes_table(events).collect()) == [("1", "ip-src"), ("2", "3")]
    assert ti.parsed_event_documents(docs).select("attributes", "feeds").first() == (5, 2)
    assert ti.events_table(events).first().feed_id == ["7", None]
    feed = '{"Feed": {"id": 1, "name": "f", "enabled": true}}'
    calls = spark.createDataFrame(
        [(1, _at(1), 200, f'[{feed}, "x", {feed.replace("1", "2")}, {{"Tag": 1}}, null]'), (2, _at(2), 200, "{}"), (3, _at(3), 500, f"[{feed}]")],
        "fetch_id long, fetched_at timestamp, status_code int, body string",
    )
    assert sorted((r.fetch_id, r.id, r.enabled) for r in ti.feed_rows(calls).collect()) == [(1, "1", True), (1, "2", True)]


def test_usable_responses_and_tables(spark):
    events = ti.usable_events(_docs(spark))
    assert sorted(r.fetch_id for r in events.collect()) == [1, 2, 3]
    ev = {r.id: r for r in ti.events_table(events).collect()}
    assert ev["10"].timestamp == "200" and ev["10"].feed_id == ["7"] and ev["10"].published is True
    assert ev["11"].feed_id is None
    attrs = {r.attribute_id: r.attribute_deleted for r in ti.attributes_table(events).collect()}
    assert attrs == {"1": True, "2": False}
    assert [tuple(r) for r in ti.orgs_table(events).collect()] == [("1", "org 1", "u", False)]


def test_loading_in_two_calls_equals_loading_in_one(spark, tmp_path):
    docs = _docs(spark)
    once = ti.ingest_events(spark, docs, f"{tmp_path}/once")
    ti.ingest_events(spark, docs.where("fetch_id = 1"), f"{tmp_path}/twice")
    twice = ti.ingest_events(spark, docs.where("fetch_id > 1"), f"{tmp_path}/twice")
    for name in ("events", "orgs", "orgcs", "attributes"):
        assert rows(twice[name]) == rows(once[name]) != []

    calls = spark.createDataFrame(
        [(n, _at(n), "feeds", 200, json.dumps([{"Feed": {"id": i, "name": f"{i} at {n}"}} for i in ids])) for n, ids in ((1, "12"), (2, "23"))],
        "fetch_id long, fetched_at timestamp, request_uri string, status_code int, body string",
    )
    ti.ingest_feeds(spark, calls.where("fetch_id = 1"), f"{tmp_path}/feeds")
    twice = ti.ingest_feeds(spark, calls.where("fetch_id = 2"), f"{tmp_path}/feeds")
    assert rows(twice) == rows(ti.feeds_table(calls)) and twice.count() == 3


def test_rejects_carry_the_first_failing_reason(spark):
    got = {r.fetch_id: r.reason for r in ti.event_doc_rejects(_docs(spark)).collect()}
    assert got == {4: "http_error", 5: "malformed_json", 6: "http_error", 7: "no_event", 8: "empty_body", 9: "no_event"}


def test_event_without_feed_and_attributes_gives_header_only(spark):
    events = ti.usable_events(_docs(spark))
    assert ti.current_attributes(events).where(F.col("attribute_event_id") == "11").count() == 0
    assert ti.event_feed_links(events).where(F.col("event_id") == "11").count() == 0
    parsed = {r.fetch_id: (r.valid, r.attributes, r.feeds) for r in ti.parsed_event_documents(_docs(spark)).collect()}
    assert parsed[3] == (True, 0, None) and parsed[4] == (False, None, None)


def test_feed_list_changes(spark):
    def call(fid, h, feeds, status=200):
        body = None if feeds is None else json.dumps([{"Feed": f} for f in feeds])
        return (fid, _at(h), "feeds", status, body)

    calls = spark.createDataFrame(
        [
            call(1, 1, [{"id": "1", "name": "a", "enabled": True}, {"id": "2", "name": "b"}]),
            call(2, 2, None, status=500),
            call(3, 3, [{"id": "1", "name": "a2", "enabled": False}, {"id": "3", "name": "c"}]),
            (4, _at(4), "feeds", 200, '[{"Feed": {"id": "1"'),
            call(5, 5, [{"id": "1", "name": "a2", "enabled": False}, {"id": "3", "name": "c", "distribution": 3}]),
        ],
        "fetch_id long, fetched_at timestamp, request_uri string, status_code int, body string",
    )
    got = rows(ti.feed_list_changes(calls))
    assert got == rows([
        (3, "1", "changed", ["enabled", "name"]), (3, "2", "removed", []), (3, "3", "added", []),
        (5, "3", "changed", ["distribution"]),
    ])
    feeds = {r.id: (r.name, r.distribution) for r in ti.feeds_table(calls).collect()}
    assert feeds == {"1": ("a2", None), "2": ("b", None), "3": ("c", "3")}


def test_components_match_union_find(spark):
    import random

    rnd = random.Random(5)
    events = [str(i) for i in range(60)]
    edges = [(e, "ip-src", f"v{rnd.randint(0, 40)}") for e in events if rnd.random() < 0.8]
    edges += [(e, "ip-src", "hot") for e in events[:20]]
    parent = {e: e for e in events}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for e, t, v in edges:
        by_value.setdefault((t, v), []).append(e)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in events:
        groups.setdefault(find(e), []).append(e)
    expected = [(e, min(g), len(g)) for g in groups.values() for e in g]
    got = event_clusters(spark.createDataFrame([(e,) for e in events], "id string"),
                         spark.createDataFrame(edges, "id string, type string, value string"))
    assert rows(got) == rows(expected)


def test_asof_picks_latest_version_at_or_before(spark):
    left = spark.createDataFrame(
        [("a", _at(5), 1), ("a", _at(5), 1), ("a", _at(1), 2), ("b", _at(9), 3), ("c", _at(9), 4), ("a", _at(23), 5)],
        "ip string, t timestamp, n int",
    )
    right = spark.createDataFrame(
        [("a", _at(2), 1, "x"), ("a", _at(5), 1, "y"), ("a", _at(5), 2, "z"), ("a", _at(6), 1, "w"), ("b", _at(0), 1, "q")],
        "ip string, ft timestamp, fid int, label string",
    )
    out = asof_latest(left, right, "ip", "t", "ft", ["ft", "fid"], bucket_micros=3_600_000_000)
    got = rows(out.select("n", F.col("match.row.label")))
    assert got == rows([(1, "z"), (1, "z"), (3, "q"), (5, "w")])


def test_previous_row_across_buckets(spark):
    from lakewarden.operators.sequences import previous_row

    times = [_at(h) + datetime.timedelta(days=d) for d, h in [(0, 1), (0, 1), (0, 5), (2, 3), (9, 0), (9, 23)]]
    data = [(i + 10, t) for i, t in enumerate(times)]
    got = {r.fetch_id: r.prev_fetch_id for r in previous_row(
        spark.createDataFrame(data, "fetch_id long, fetched_at timestamp"), ["fetched_at", "fetch_id"], ["fetch_id"]
    ).collect()}
    assert got == {10: None, 11: 10, 12: 11, 13: 12, 14: 13, 15: 14}


def test_response_bodies_are_parsed_a_fixed_number_of_times(spark):
    docs = spark.createDataFrame([(1, None, 200, '{"Event": {"id": "1"}}')], "fetch_id long, fetched_at timestamp, status_code int, body string")
    for parsed in (ti.usable_events(docs), ti.parsed_event_documents(docs)):
        # Not once for every field that is read from it.
        assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 5
