import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakewarden.session import new_run_folder
from lakewarden.streaming.compaction import open_alert_tables
from lakewarden.streaming.records import ENVELOPE_SCHEMA, explode_records, rejected_envelopes

UTC = datetime.timezone.utc


def _env(seq, records, part="0", when=None, raw=None):
    # Made-up alert-stream envelopes for the tests.
    body = raw if raw is not None else json.dumps({"records": records})
    when = when or datetime.datetime(2024, 3, 1, 0, seq % 60, tzinfo=UTC)
    return (body, part, str(seq * 10), str(seq), when, None, None, {"DataSource": "t"}, {"x-opt-sequence-number": str(seq)})


def _rec(typ, ip="10.0.0.1", t="2024-03-01T00:12:05.5979310Z", **kw):
    r = {"Type": typ, "TimeGenerated": t, "NetworkSourceIP": ip}
    r.update(kw)
    return r


def _batch1():
    return [
        _env(1, [_rec("SecurityAlert"), _rec("Security Alert", Tags=["x", "y"])]),
        _env(2, [_rec(None), _rec("x/../y"), {"Type": "", "timeGenerated": "2024-03-01T00:00:00Z"}]),
        _env(3, [], raw="{bad"),
        _env(4, [], raw="{}"),
        _env(5, []),
        _env(6, [_rec("SecurityIncident", AdditionalData={"alertsCount": "3", "tactics": ["a"]})]),
    ]


ARROW_SCHEMA = pa.schema([
    ("body", pa.string()), ("partition", pa.string()), ("offset", pa.string()), ("sequenceNumber", pa.string()),
    ("enqueuedTime", pa.timestamp("us", tz="UTC")), ("publisher", pa.string()), ("partitionKey", pa.string()),
    ("properties", pa.map_(pa.string(), pa.string())), ("systemProperties", pa.map_(pa.string(), pa.string())),
])


def _write(spark, folder, name, data, mtime):
    """Land one envelope file with the given modification time."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    columns = list(zip(*data))
    table = pa.table(
        [pa.array([list(m.items()) if m is not None else None for m in col], type=f.type) if isinstance(f.type, pa.MapType)
         else pa.array(list(col), type=f.type) for col, f in zip(columns, ARROW_SCHEMA)],
        schema=ARROW_SCHEMA,
    )
    path = os.path.join(local, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_record_parsing_rules(spark):
    env = spark.createDataFrame(_batch1(), ENVELOPE_SCHEMA)
    recs = explode_records(env, with_index=True)
    names = sorted(r.table_name for r in recs.collect())
    assert names == ["SecurityAlert", "SecurityIncident", "Security_Alert", "_unknown", "_unknown", "x/../y"]
    tags = recs.where(F.col("Type") == "Security Alert").first().Tags
    assert tags == '["x","y"]'
    inc = recs.where(F.col("Type") == "SecurityIncident").first()
    assert inc.AdditionalData.alertsCount is None and inc.AdditionalData.tactics == ["a"]
    assert inc.TimeGenerated == datetime.datetime(2024, 3, 1, 0, 12, 5, 597931)
    rej = {r.sequenceNumber: r.reason for r in rejected_envelopes(env).collect()}
    assert rej == {"3": "unparseable", "4": "no_records", "5": "no_records"}


def test_broker_messages_become_envelopes(spark):
    from lakewarden.streaming.records import ENVELOPE_SCHEMA, envelopes_from_broker, explode_records

    # A made-up message in the columns of the Kafka source.
    at = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    messages = spark.createDataFrame(
        [(b"k", b'{"records": [{"Type": "A"}, {"Type": "B"}]}', "t", 3, 41, at, 0, [("h", b"1"), ("h", b"2")])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
        "headers array<struct<key string, value binary>>",
    )
    envelopes = envelopes_from_broker(messages)
    assert [(f.name, f.dataType) for f in envelopes.schema] == [(f.name, f.dataType) for f in ENVELOPE_SCHEMA]
    got = envelopes.first()
    assert (got.partition, got.offset, got.sequenceNumber, got.partitionKey, got.properties) == ("3", "41", "41", "k", {"h": "2"})
    assert got.enqueuedTime.timestamp() == at.timestamp() and explode_records(envelopes).count() == 2


def test_records_keep_their_places_beside_other_elements(spark):
    env = spark.createDataFrame([_env(1, None, raw='{"records": [{"Type": "A"}, "x", {"Type": "B"}, null]}'), _env(2, None, raw='{"records": ["x"]}')], ENVELOPE_SCHEMA)
    assert sorted((r.record_index, r.Type) for r in explode_records(env, with_index=True).collect()) == [(0, "A"), (2, "B")]
    assert [(r.sequenceNumber, r.reason) for r in rejected_envelopes(env).collect()] == [("2", "no_records")]
