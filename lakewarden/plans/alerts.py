"""Analytics over alert-stream records (the rows of the per-type tables).

Every function takes the record rows as written by the ingest (envelope
columns, record fields, ``table_name``), so it runs the same on the stored
tables or on records parsed straight from envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.text import norm, norm_nonempty
from lakewarden.functions.times import MICROS_PER_HOUR, seconds_between, utc_date
from lakewarden.operators.asof import asof_latest
from lakewarden.operators.ranges import sums_in_ranges
from lakewarden.plans.syslog import ERROR_LEVELS, current_lines, lines_by_address
from lakewarden.streaming.records import parse_body

# Record field -> indicator types it is matched against.
FIELD_INDICATOR_TYPES = {
    "NetworkSourceIP": ("ip-src", "ip-dst"),
    "DomainName": ("domain", "hostname"),
    "FileHashValue": ("md5", "sha256"),
    "Url": ("url",),
}

# Record tables that hold incidents and alerts.
INCIDENT_TABLES = ("SecurityIncident", "SecurityAlert", "Security_Alert")


def distinct_record_types(records: DataFrame) -> DataFrame:
    return records.groupBy("Type", "table_name").agg(F.count(F.lit(1)).alias("records"))


def _distinct_elements(c):
    return F.array_distinct(F.filter(c, lambda x: x.isNotNull()))


def tactics_per_day(records: DataFrame) -> DataFrame:
    r = records.where(F.col("TimeGenerated").isNotNull()).select(
        utc_date(F.col("TimeGenerated")).alias("day"),
        F.explode(_distinct_elements(F.col("AdditionalData.tactics"))).alias("tactic"),
    )
    return r.groupBy("day", "tactic").agg(F.count(F.lit(1)).alias("records"))


def technique_counts_by_tenant(records: DataFrame) -> DataFrame:
    r = records.select("TenantId", F.explode(_distinct_elements(F.col("AdditionalData.techniques"))).alias("technique"))
    counts = r.groupBy("TenantId", "technique").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy(F.col("TenantId").alias("tenant")).agg(F.sum("records").alias("total"))
    return counts.join(totals, F.col("TenantId").eqNullSafe(F.col("tenant"))).select(
        "TenantId", "technique", "records", (F.col("records") / F.col("total")).alias("tenant_share")
    )


def daily_by_tenant(records: DataFrame) -> DataFrame:
    r = records.where(F.col("TimeGenerated").isNotNull())
    return r.groupBy(utc_date(F.col("TimeGenerated")).alias("day"), "TenantId", "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "sequenceNumber").alias("envelopes"),
    )


def owner_workload(records: DataFrame) -> DataFrame:
    r = records.where(F.col("table_name").isin(*INCIDENT_TABLES)).withColumn(
        "owner", norm_nonempty(F.col("Owner.email"))
    )
    return r.groupBy("owner", "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("Active").eqNullSafe(True), 1)).alias("active_records"),
        F.coalesce(F.sum("AdditionalData.alertsCount"), F.lit(0)).cast("long").alias("alerts"),
        F.max("TimeGenerated").alias("last_time"),
    )


def late_records(records: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    lag = seconds_between(F.col("enqueuedTime"), F.col("TimeGenerated"))
    return records.where(F.col("TimeGenerated").isNotNull() & (lag > max_lag_seconds)).select(
        "partition", "sequenceNumber", "table_name", "TimeGenerated", "enqueuedTime", lag.alias("lag_seconds")
    )


def _map_text(c):
    return F.to_json(F.array_sort(F.map_entries(c)))


def replayed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Messages delivered more than once, and whether all copies are identical."""
    row = F.struct(
        *[
            _map_text(F.col(c)).alias(c) if dict(envelopes.dtypes)[c].startswith("map") else F.col(f"`{c}`")
            for c in envelopes.columns
        ]
    )
    g = envelopes.groupBy("partition", "sequenceNumber").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
    )
    return g.where(F.col("deliveries") > 1).select(
        "partition", "sequenceNumber", "deliveries", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def envelope_source_counts(envelopes: DataFrame) -> DataFrame:
    p = parse_body(envelopes)
    n = F.coalesce(F.size(F.array_compact("payload.records")), F.lit(0))
    return p.groupBy(F.col("properties")["DataSource"].alias("data_source")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(n).cast("long").alias("records"),
        F.count(F.when(n == 0, 1)).alias("rejected"),
        F.sum(F.octet_length(F.col("body"))).cast("long").alias("bytes"),
    )


def log_context(records: DataFrame, lines: DataFrame, hours: int = 24) -> DataFrame:
    """For every alert with a source address, the log lines that carry it in the hours before: how many, errors, first and last.

    ``records`` are indexed alert records; of a message delivered again one copy counts.
    """
    alerts = records.where(F.col("table_name").isin(*INCIDENT_TABLES)).dropDuplicates(["partition", "sequenceNumber", "record_index"]).select(
        "partition", "sequenceNumber", "record_index", "table_name", "TimeGenerated", norm_nonempty(F.col("NetworkSourceIP")).alias("ip"),
        (F.unix_micros("TimeGenerated") - hours * MICROS_PER_HOUR).alias("low"), F.unix_micros("TimeGenerated").alias("high"),
    ).where("ip IS NOT NULL AND high IS NOT NULL")
    is_error = F.coalesce(F.lower(F.trim("Severity_Level")).isin(*ERROR_LEVELS), F.lit(False))
    by_address = lines_by_address(current_lines(lines)).select(
        "ip", F.unix_micros("TimeGenerated_UTC").alias("at"), F.lit(1).alias("lines"), is_error.cast("int").alias("error_lines")
    )
    found = sums_in_ranges(alerts, by_address, ["ip"], ["lines", "error_lines"])
    return alerts.join(found, ["ip", "low", "high"]).select(
        "partition", "sequenceNumber", "record_index", "table_name", "TimeGenerated", "ip", "lines", "error_lines",
        F.timestamp_micros("first_at").alias("first_line"), F.timestamp_micros("last_at").alias("last_line"),
    )


def confidence_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    r = records.where((F.col("table_name") == "ThreatIntelligenceIndicator") & F.col("ConfidenceScore").isNotNull())
    q = F.percentile_approx("ConfidenceScore", [0.5, 0.9], accuracy)
    return r.groupBy("ThreatType").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "ThreatType", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def _indicator_kinds(active: DataFrame) -> DataFrame:
    """(field, value, events) for active indicators, by the record field each type matches."""
    pairs = [(f, t) for f, ts in FIELD_INDICATOR_TYPES.items() for t in ts]
    mapping = F.create_map(*[F.lit(x) for ft in pairs for x in (ft[1], ft[0])])
    return (
        active.select(mapping[F.col("attribute_type")].alias("field"), "value", "attribute_event_id")
        .where(F.col("field").isNotNull() & F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count_distinct("attribute_event_id").alias("events"))
    )


def ioc_hits(records_with_index: DataFrame, active: DataFrame) -> DataFrame:
    """(record, field) pairs whose normalised value is an active indicator of the matching kind."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), norm(F.col(f)).alias("value")) for f in FIELD_INDICATOR_TYPES])
    r = records_with_index.select(
        "partition", "sequenceNumber", "record_index", "table_name", F.explode(fields).alias("fv")
    ).select("partition", "sequenceNumber", "record_index", "table_name", "fv.field", "fv.value").where(
        F.col("value").isNotNull()
    )
    return r.join(_indicator_kinds(active), ["field", "value"]).select(
        "partition", "sequenceNumber", "record_index", "table_name", "field", "value", "events"
    )


def ips_without_indicator(records: DataFrame, active: DataFrame) -> DataFrame:
    ips = records.select(norm_nonempty(F.col("NetworkSourceIP")).alias("ip")).where(F.col("ip").isNotNull())
    counts = ips.groupBy("ip").agg(F.count(F.lit(1)).alias("records"))
    listed = active.select(F.col("value").alias("ip")).where(F.col("ip").isNotNull()).distinct()
    return counts.join(listed, "ip", "left_anti")


def ip_activity_profile(syslog_table: DataFrame, records: DataFrame, attributes: DataFrame) -> DataFrame:
    host = (
        syslog_table.select(norm_nonempty(F.col("Host_IP")).alias("ip")).where(F.col("ip").isNotNull())
        .groupBy("ip").agg(F.count(F.lit(1)).alias("host_lines"))
    )
    alerts = (
        records.select(norm_nonempty(F.col("NetworkSourceIP")).alias("ip")).where(F.col("ip").isNotNull())
        .groupBy("ip").agg(F.count(F.lit(1)).alias("alert_records"))
    )
    ind = (
        attributes.where(
            F.col("attribute_type").isin("ip-src", "ip-dst") & ~F.coalesce(F.col("attribute_deleted"), F.lit(False))
        )
        .select(norm_nonempty(F.col("attribute_value")).alias("ip"), "attribute_event_id", "attribute_to_ids")
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count_distinct("attribute_event_id").alias("indicator_events"),
            F.coalesce(F.max(F.col("attribute_to_ids").eqNullSafe(True)), F.lit(False)).alias("ids_flagged"),
            F.lit(1).alias("in_ind"),
        )
    )
    j = host.join(alerts, "ip", "full_outer").join(ind, "ip", "full_outer")
    present = (
        F.when(F.col("host_lines").isNotNull(), 1).otherwise(0)
        + F.when(F.col("alert_records").isNotNull(), 1).otherwise(0)
        + F.when(F.col("in_ind").isNotNull(), 1).otherwise(0)
    )
    return j.where(present >= 2).select(
        "ip",
        F.coalesce("host_lines", F.lit(0)).alias("host_lines"),
        F.coalesce("alert_records", F.lit(0)).alias("alert_records"),
        F.coalesce("indicator_events", F.lit(0)).alias("indicator_events"),
        F.coalesce("ids_flagged", F.lit(False)).alias("ids_flagged"),
    )


def alert_indicator_asof(records: DataFrame, versions: DataFrame) -> DataFrame:
    """For each alert with a source IP, the latest indicator version known at its time.

    ``versions``: one row per (usable event fetch, attribute) with
    ``fetch_id, fetched_at, attribute_id, event_id, to_ids, deleted, value``.
    Ties on fetch time go to the greater fetch id, then the smaller attribute id.
    """
    alerts = records.select(
        "partition", "sequenceNumber", "TimeGenerated", norm_nonempty(F.col("NetworkSourceIP")).alias("ip")
    ).where(F.col("ip").isNotNull() & F.col("TimeGenerated").isNotNull())
    v = versions.withColumn("value", norm_nonempty(F.col("value"))).where(
        F.col("value").isNotNull() & F.col("fetched_at").isNotNull()
    )
    # One version per (value, fetch): the smallest attribute id (numerically, then as text).
    id_order = F.struct(
        F.col("attribute_id").isNull().alias("missing"),
        F.col("attribute_id").try_cast("decimal(38,0)").alias("n"),
        F.col("attribute_id").alias("s"),
    )
    v = (
        v.groupBy("value", "fetched_at", "fetch_id")
        .agg(F.min(F.struct(id_order.alias("o"), F.struct("attribute_id", "event_id", "to_ids", "deleted").alias("a"))).alias("m"))
        .select("value", "fetched_at", "fetch_id", "m.a.*")
    )
    v = v.withColumnRenamed("value", "ip")
    out = asof_latest(alerts, v, key="ip", left_time="TimeGenerated", right_time="fetched_at",
                      right_order=["fetched_at", "fetch_id"])
    return out.select(
        "partition", "sequenceNumber", "TimeGenerated", "ip",
        F.col("match.row.attribute_id").alias("attribute_id"),
        F.col("match.row.event_id").alias("event_id"),
        F.col("match.row.to_ids").alias("to_ids"),
        F.col("match.row.deleted").alias("deleted"),
        F.col("match.row.fetched_at").alias("fetched_at"),
    )


def indicator_sightings(syslog_table: DataFrame, records: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per active indicator (type, normalised value): where and when its value was seen.

    IP indicators are looked for in syslog host IPs and in IPv4 mentions of
    syslog messages; every kind in the matching alert-record field.  Each
    source is aggregated per value before the joins, so the joins are on one
    row per value.  Indicators never seen get zero counts and NULL times.
    """
    from lakewarden.functions.text import ipv4_mentions
    from lakewarden.plans.threat_intel import active_indicators

    act = active_indicators(attributes).select("attribute_type", "value").where(F.col("value").isNotNull()).distinct()
    ip_types = FIELD_INDICATOR_TYPES["NetworkSourceIP"]

    def per_value(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("value").agg(
            F.count(F.lit(1)).alias(name), F.min("t").alias(name + "_first"), F.max("t").alias(name + "_last")
        )

    host = per_value(syslog_table.select(norm(F.col("Host_IP")).alias("value"), F.col("TimeGenerated_UTC").alias("t"))
                     .where(F.col("value").isNotNull()), "syslog_host_lines")
    msg = per_value(syslog_table.select(F.explode(ipv4_mentions(F.col("Syslog_Message"))).alias("value"),
                                        F.col("TimeGenerated_UTC").alias("t")), "syslog_message_lines")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), norm(F.col(f)).alias("value")) for f in FIELD_INDICATOR_TYPES])
    rec = records.select(F.explode(fields).alias("fv"), F.col("TimeGenerated").alias("t")).select("fv.field", "fv.value", "t")
    rec = rec.where(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("alert_records"), F.min("t").alias("alert_records_first"), F.max("t").alias("alert_records_last")
    )
    pairs = [(f, t) for f, ts in FIELD_INDICATOR_TYPES.items() for t in ts]
    field_of = F.create_map(*[F.lit(x) for ft in pairs for x in (ft[1], ft[0])])
    is_ip = F.col("attribute_type").isin(*ip_types)
    j = (
        act.withColumn("field", field_of[F.col("attribute_type")])
        .join(host, ["value"], "left")
        .join(msg, ["value"], "left")
        .join(rec, ["field", "value"], "left")
    )
    first = F.least(
        F.when(is_ip, F.col("syslog_host_lines_first")), F.when(is_ip, F.col("syslog_message_lines_first")),
        F.col("alert_records_first"),
    )
    last = F.greatest(
        F.when(is_ip, F.col("syslog_host_lines_last")), F.when(is_ip, F.col("syslog_message_lines_last")),
        F.col("alert_records_last"),
    )
    return j.select(
        "attribute_type", "value",
        F.when(is_ip, F.coalesce("syslog_host_lines", F.lit(0))).otherwise(F.lit(0)).alias("syslog_host_lines"),
        F.when(is_ip, F.coalesce("syslog_message_lines", F.lit(0))).otherwise(F.lit(0)).alias("syslog_message_lines"),
        F.coalesce("alert_records", F.lit(0)).alias("alert_records"),
        first.alias("first_seen"), last.alias("last_seen"),
    )
