"""Sums in time ranges, and the alert and login reports built on them.  All rows are made up for the tests."""

import datetime
import random

from lakewarden.operators.ranges import sums_in_ranges


def test_sums_equal_comparing_every_range_with_every_row(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "a", "b", None]), rnd.choice([None, *range(100)]), rnd.randint(0, 3)) for _ in range(300)]
    ranges = [(rnd.choice(["a", "b", "c", None]), low, low + rnd.randint(0, 60)) for low in (rnd.randint(-20, 110) for _ in range(100))]
    want = set()
    for who, low, high in ranges:
        inside = [(at, n) for e, at, n in rows if e == who and at is not None and low <= at <= high]
        times = [at for at, _ in inside]
        if who:
            want.add((who, low, high, sum(n for _, n in inside), min(times, default=None), max(times, default=None)))
    got = sums_in_ranges(
        spark.createDataFrame(ranges, "who string, low long, high long").dropna(),
        spark.createDataFrame(rows, "who string, at long, n int"), ["who"], ["n"], slot=7,
    ).select("who", "low", "high", "n", "first_at", "last_at").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def _line(key, time, message, ip=None, severity="info", delivered=1):
    at = datetime.datetime(2024, 3, delivered, tzinfo=datetime.timezone.utc)
    return (key, time, None, "Web-1 ", ip, "auth", severity, "sshd", message, None, f"{delivered}.csv", at)
