import datetime
import random

from pyspark.sql import functions as F

from lakewarden.operators.sequences import previous_time, session_numbers
from lakewarden.plans import syslog
from lakewarden.sources.tables import open_table
from tests.helpers import rows

UTC = datetime.timezone.utc
RAW = (
    "EventId bigint, TimeGenerated_Abu_Dhabi_Muscat string, EventTime_Abu_Dhabi_Muscat string, Host_Name string, "
    "Host_IP string, Facility string, Severity_Level string, Program string, Syslog_Message string, Rule_ID string, "
    "source_file string, delivered_at timestamp"
)


def _line(eid, msg, file, day, t="2024-03-01 10:00:00", host="h1", sev="Error"):
    return (eid, t, t, host, "10.0.0.1", "auth", sev, "sshd", msg, None, file,
            datetime.datetime(2024, 3, day, tzinfo=UTC))


def _deliveries():
    # Made-up syslog lines: repeated keys in the first delivery, NULL keys, a key
    # sent again with a changed message, and a key first seen in a later delivery.
    return [
        _line(1, "a", "f1.csv", 1), _line(1, "a-dup", "f1.csv", 1), _line(2, "b", "f1.csv", 1),
        _line(None, "n1", "f1.csv", 1), _line(None, "n2", "f1.csv", 1),
        _line(2, "b2", "f2.csv", 2), _line(3, "c", "f2.csv", 2), _line(None, "n3", "f2.csv", 2),
        _line(None, "n4", "f2.csv", 2), _line(3, "c", "f2.csv", 2),
        _line(3, "c3", "f3.csv", 3, t="N/A"), _line(1, "a3", "f3.csv", 3),
    ]


def test_closed_form_equals_applying_deliveries_one_by_one(spark, workdir):
    lines = spark.createDataFrame(_deliveries(), RAW)
    path = workdir + "/seq"
    for f in ("f1.csv", "f2.csv", "f3.csv"):
        syslog.apply_delivery(spark, lines.where(F.col("source_file") == f), path)
    sequential = open_table(spark, path).select(*syslog.SYSLOG_TABLE_COLUMNS)
    closed = syslog.syslog_table(lines)
    written = syslog.ingest_syslog(spark, lines, workdir + "/batch")
    assert rows(closed) == rows(sequential)
    assert rows(written) == rows(closed)
    by_key = {}
    for r in closed.collect():
        by_key.setdefault(r.EventId, []).append(r.Syslog_Message)
    assert sorted(by_key[1]) == ["a3", "a3"]
    assert by_key[2] == ["b2"]
    assert by_key[3] == ["c3"]
    assert len(by_key[None]) == 3


def test_quarantine_lists_every_failing_check(spark):
    df = spark.createDataFrame(
        [_line(None, "x", "f", 1, t=None), _line(5, "y", "f", 1, t=""), _line(6, "z", "f", 1, t="2024/01/01 00:00:00"),
         _line(7, "ok", "f", 1)],
        RAW,
    )
    got = {r.EventId: r.reasons for r in syslog.quarantine_checks(df).collect()}
    assert got == {None: ["null_key", "missing_time"], 5: ["bad_time", "missing_time"], 6: ["bad_time"]}


def _times(n, seed, hosts=("hot", "cold")):
    rnd = random.Random(seed)
    base = datetime.datetime(2024, 3, 1, tzinfo=UTC)
    out = []
    for _ in range(n):
        h = hosts[0] if rnd.random() < 0.7 else hosts[1]
        t = base + datetime.timedelta(seconds=rnd.choice([rnd.randint(0, 400_000), 7200, 7200, 10800]))
        out.append((h, t))
    return out


def test_bucketed_previous_time_equals_brute_force(spark):
    data = _times(400, 1)
    data += data[:30]  # ties in time
    df = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(data)], "i int, host string, t timestamp")
    got = previous_time(df, ["host"], "t", "prev", width=600_000_000)
    expected = []
    for i, (h, t) in enumerate(data):
        others = [u for j, (g, u) in enumerate(data) if j != i and g == h and u <= t]
        expected.append((i, max(others) if others else None))
    assert rows(got.select("i", "prev")) == rows(expected)


def test_bucketed_sessions_equal_brute_force(spark):
    data = _times(400, 2)
    data += data[:30]
    df = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(data)], "i int, host string, t timestamp")
    got = {r.i: r.n for r in session_numbers(df, ["host"], "t", 1800, "n", width=900_000_000).collect()}
    for host in {h for h, _ in data}:
        ts = sorted({t for h, t in data if h == host})
        n, number = 0, {}
        for k, t in enumerate(ts):
            if k == 0 or (t - ts[k - 1]).total_seconds() > 1800:
                n += 1
            number[t] = n
        for i, (h, t) in enumerate(data):
            if h == host:
                assert got[i] == number[t]


def _table(spark, pairs, sev="Error"):
    data = [(i, t, t, h, "10.0.0.1", "auth", sev, "p", "m", None, "f", t) for i, (h, t) in enumerate(pairs)]
    return spark.createDataFrame(data, ", ".join(
        ["EventId bigint", "TimeGenerated_UTC timestamp", "EventTime_UTC timestamp", "Host_Name string",
         "Host_IP string", "Facility string", "Severity_Level string", "Program string", "Syslog_Message string",
         "Rule_ID string", "source_file string", "delivered_at timestamp"]))


def test_error_gaps_and_sessions_match_brute_force(spark):
    pairs = _times(300, 3, hosts=("Hot ", "cold"))
    pairs += pairs[:20]  # stored repeats tie in time
    table = _table(spark, pairs)
    gaps = {(r.EventId): (r.prev_time, r.gap_seconds) for r in syslog.host_error_gaps(table).collect()}
    for i, (h, t) in enumerate(pairs):
        others = [u for j, (g, u) in enumerate(pairs) if j != i and g.strip().lower() == h.strip().lower() and u <= t]
        prev = max(others) if others else None
        want = (prev.replace(tzinfo=None) if prev else None, (t - prev).total_seconds() if prev else None)
        assert gaps[i] == want
    sessions = rows(syslog.host_sessions(table).select("host", "session_no", "session_start", "session_end", "lines"))
    expected = []
    for host in {h.strip().lower() for h, _ in pairs}:
        ts = sorted(t for h, t in pairs if h.strip().lower() == host)
        groups = [[ts[0]]]
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 1800:
                groups.append([])
            groups[-1].append(b)
        expected += [(host, n + 1, g[0], g[-1], len(g)) for n, g in enumerate(groups)]
    assert sessions == rows(expected)


def test_volume_outliers_count_silent_hours(spark):
    base = datetime.datetime(2024, 3, 1, tzinfo=UTC)
    pairs = [("h", base + datetime.timedelta(hours=k)) for k in range(0, 24)]
    pairs += [("h", base + datetime.timedelta(hours=5, minutes=m)) for m in range(1, 30)]
    got = syslog.host_volume_outliers(_table(spark, pairs)).collect()
    assert [(r.host, r.lines) for r in got] == [("h", 30)]
    counts = [1] * 24
    counts[5] = 30
    mean = sum(counts) / 24
    sd = (sum((c - mean) ** 2 for c in counts) / 24) ** 0.5
    assert abs(got[0].mean - mean) < 1e-9 and abs(got[0].stddev - sd) < 1e-9


def test_landed_lines_are_parsed_once(spark, workdir, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(key):
        parsed.add(1)
        return key

    lines = spark.createDataFrame(_deliveries(), RAW).withColumn("EventId", counted("EventId"))
    monkeypatch.setattr(syslog, "read_by_extension", lambda *_, **__: lines)
    syslog.load_landed_deliveries(spark, ["f1.csv", "f2.csv"], workdir + "/syslog")
    assert parsed.value == len(_deliveries())


def test_lines_that_are_alike_stay_together_when_spread_over_files(spark, workdir):
    programs = ["cron", "nginx", "sshd"]
    lines = spark.range(600, numPartitions=1).select(
        F.col("id").alias("EventId"), F.element_at(F.array(*map(F.lit, programs)), (F.col("id") % 3 + 1).cast("int")).alias("Program"),
        F.lit("h1").alias("Host_Name"), F.col("id").cast("string").alias("Syslog_Message"),
    )
    table = syslog.write_rebalanced(spark, lines, workdir + "/lines")
    assert rows(table) == rows(lines)
    files = table.groupBy(F.input_file_name()).agg(F.collect_list("Program").alias("programs")).collect()
    assert [len(f.programs) for f in files] == [100] * 6
    assert all(f.programs == sorted(f.programs) for f in files)
