import datetime

from lakewarden.plans import jobs

UTC = datetime.timezone.utc
RAW = (
    "EventId bigint, TimeGenerated_Abu_Dhabi_Muscat string, EventTime_Abu_Dhabi_Muscat string, Host_Name string, "
    "Host_IP string, Facility string, Severity_Level string, Program string, Syslog_Message string, Rule_ID string, "
    "source_file string, delivered_at timestamp"
)


def _lines(n, file="f1.csv"):
    # Made-up syslog lines for the test.
    at = datetime.datetime(2024, 3, 1, tzinfo=UTC)
    return [(i, "2024-03-01 10:00:00", "2024-03-01 10:00:00", "h", "10.0.0.1", "auth", "Error", "sshd", "m", None,
             file, at) for i in range(n)]


def test_stored_table_is_rebuilt_when_the_source_changes(spark, workdir):
    landing = workdir + "/landing"
    spark.createDataFrame(_lines(3), RAW).write.parquet(landing + "/syslog_lines.parquet")
    assert jobs.syslog_table(spark, landing).count() == 3
    assert jobs.syslog_table(spark, landing).count() == 3
    spark.createDataFrame(_lines(5), RAW).write.mode("overwrite").parquet(landing + "/syslog_lines.parquet")
    assert jobs.syslog_table(spark, landing).count() == 5
