"""Failed logins and message patterns, worked out by hand on made-up log lines."""

import datetime

from lakewarden.plans import syslog

COLUMNS = "EventId long, TimeGenerated_Abu_Dhabi_Muscat string, Host_Name string, Program string, Syslog_Message string, source_file string, delivered_at timestamp"


def _lines(spark, rows):
    landed = datetime.datetime(2024, 3, 2)
    return spark.createDataFrame([(*r, "a.csv", landed) for r in rows], COLUMNS)


def test_failed_logins_per_address(spark):
    ssh = "Failed password for {} from 10.0.0.9 port 22"
    found = syslog.failed_login_sources(_lines(spark, [
        (1, "2024-03-01 04:30:00", "web", "sshd", ssh.format("root")),
        (2, "2024-03-01 05:30:00", "WEB ", "sshd", ssh.format("invalid user Root")),
        (None, "2024-03-01 05:30:00.000001", "db", "sshd", ssh.format("eve")),
        (None, "2024-03-01 05:30:00.000001", None, "sshd", ssh.format("eve")),
        (3, None, "db", "sshd", ssh.format("late")),
        (4, "2024-03-01 05:00:00", "db", "sshd", "failed password for root from 10.0.0.9 port 22"),
        (5, "2024-03-01 05:00:00", "pc", "win", "An account failed to log on. Account Name: bob Source Network Address: ::1 Port: 1"),
        (6, "2024-03-01 05:00:00", "pc", "win", None),
    ])).collect()
    by = {r.address: r for r in found}
    assert set(by) == {"10.0.0.9", "::1"}
    r = by["10.0.0.9"]
    # The first and second failure are 3600 s apart; the last three lie within a microsecond.
    assert (r.failures, r.accounts, r.hosts, r.peak_hour) == (4, 2, 2, 3)
    assert r.first_time == datetime.datetime(2024, 3, 1, 0, 30)
    assert by["::1"].peak_hour == by["::1"].failures == 1


def test_an_hour_includes_both_ends(spark):
    message = "Failed password for a from b port"
    found = syslog.failed_login_sources(_lines(spark, [
        (n, f"2024-03-01 {t}", "h", "sshd", message) for n, t in enumerate(("04:59:59", "05:30:00", "05:59:59", "06:00:00"))
    ])).first()
    assert found.peak_hour == 3


def test_words_with_digits_become_stars(spark):
    found = syslog.message_templates(_lines(spark, [
        (1, "2024-03-01 04:00:00", "a", "k", "eth0: link up, 1000Mbps, full-duplex"),
        (2, None, "A ", "k", "eth1: link up, x9, full-duplex"),
        (3, None, None, None, ""),
        (4, None, "b", "k", "  no digits\there  "),
        (5, None, "b", "k", "tab\t7 here"),
        (6, None, "b", "k", None),
    ])).collect()
    assert {(r.Program, r.template, r["lines"], r.hosts) for r in found} == {
        ("k", "* link up, * full-duplex", 2, 1), (None, "", 1, 0), ("k", "  no digits\there  ", 1, 1), ("k", "* here", 1, 1),
    }
