"""Physical plan checks: no Python on the hot path, pruning reaches the scans."""

from lakewarden.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_syslog_and_alert_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.syslog_daily_severity, jobs.host_sessions, jobs.ioc_hits_in_alerts, jobs.alert_indicator_asof,
                jobs.ingest_event_attributes):
        plan = _plan(job(spark, folder))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in plan, (job.__name__, marker)


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.landed_volume_by_format(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<path:string,size_bytes:bigint,modified_at:timestamp>" in plan


def test_type_table_read_prunes_partitions(spark, data_root):
    df = jobs.alert_type_table_read(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(table_name" in plan and "SecurityIncident" in plan
