from pyspark.sql import functions as F

from lakewarden.plans import alerts, jobs


def test_quantiles_are_group_values_within_one_percent_rank(spark, data_root):
    records = jobs.alert_records(spark, f"{data_root}/sf0.01")
    got = {r.ThreatType: r for r in alerts.confidence_quantiles(records).collect()}
    scores = (
        records.where((F.col("table_name") == "ThreatIntelligenceIndicator") & F.col("ConfidenceScore").isNotNull())
        .groupBy("ThreatType").agg(F.collect_list("ConfidenceScore").alias("s")).collect()
    )
    assert {r.ThreatType for r in scores} == set(got)
    for r in scores:
        values = sorted(r.s)
        n = len(values)
        row = got[r.ThreatType]
        assert row.records == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
