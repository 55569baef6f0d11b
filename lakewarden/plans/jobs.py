"""Jobs over a landing folder of source tables.

Each job takes a SparkSession and the folder that holds the landed source
tables (``syslog_lines``, ``misp_feed_lists``, ``misp_event_docs``,
``hub_envelopes``, ``landed_files``, one Parquet dataset each) and returns a
DataFrame.  Jobs that write lake tables or run streams write under a fresh
folder inside ``spark.checkpoint.dir`` and return the written result read
back, so what they return is what a reader of the lake sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.counts import row_counts
from lakewarden.operators.dedupe import dedupe_by_key
from lakewarden.operators.merge import upsert
from lakewarden.operators.pages import page_index, write_pages
from lakewarden.operators.writes import create_table, overwrite_table, replace_table
from lakewarden.plans import alerts, landing, profiles, reach, sql, syslog, threat_intel
from lakewarden.plans.lake import stored_table
from lakewarden.session import new_run_folder, source_path
from lakewarden.sources import readers
from lakewarden.sources.tables import open_table
from lakewarden.streaming import alerts as alert_stream
from lakewarden.streaming import stateful

SOURCE_TABLES = ("syslog_lines", "misp_feed_lists", "misp_event_docs", "hub_envelopes", "landed_files")


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, table))


# ------------------------------------------------------------- derived inputs


def syslog_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The syslog table after loading every delivery (stored on first use)."""
    return stored_table(spark, source_dir, "syslog", ["syslog_lines"],
                        lambda: syslog.syslog_table(_read(spark, source_dir, "syslog_lines")))


def usable_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed usable event responses (fetch_id, fetched_at, e), stored on first use."""
    return stored_table(spark, source_dir, "usable_events", ["misp_event_docs"],
                        lambda: threat_intel.usable_events(_read(spark, source_dir, "misp_event_docs")))


def attributes_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_table(spark, source_dir, "attributes", ["misp_event_docs"],
                        lambda: threat_intel.attributes_table(usable_events(spark, source_dir)))


def events_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_table(spark, source_dir, "events", ["misp_event_docs"],
                        lambda: threat_intel.events_table(usable_events(spark, source_dir)))


def alert_records(spark: SparkSession, source_dir: str, with_index: bool = False) -> DataFrame:
    """Alert records parsed from every envelope (repeats kept), as the ingest writes them,
    without the envelope body (stored on first use, with each record's position in its body).

    The body is the one large column and every record repeats its envelope's;
    no analytic reads it, so the stored copy leaves it out.
    """
    from lakewarden.streaming.records import explode_records

    recs = stored_table(spark, source_dir, "alert_records", ["hub_envelopes"],
                        lambda: explode_records(_read(spark, source_dir, "hub_envelopes"), with_index=True).drop("body"))
    return recs if with_index else recs.drop("record_index")


def _active(spark: SparkSession, source_dir: str, types=None) -> DataFrame:
    return threat_intel.active_indicators(attributes_table(spark, source_dir), types)


# ------------------------------------------------------------------ syslog


def ingest_syslog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every syslog delivery into a new syslog table and return it."""
    path = new_run_folder(spark, "syslog") + "/syslog"
    return syslog.ingest_syslog(spark, _read(spark, source_dir, "syslog_lines"), path)


def merge_touched_parts(spark, source_dir):
    """Merge each delivery into a table kept in parts, rewriting only those that hold its keys, and log what changed."""
    return syslog.merge_deliveries(spark, _read(spark, source_dir, "syslog_lines"), new_run_folder(spark, "parts") + "/syslog")


def syslog_daily_severity(spark, source_dir):
    """Lines per UTC day and severity after all deliveries are merged."""
    return syslog.daily_severity(syslog_table(spark, source_dir))


def noisiest_hosts(spark, source_dir):
    """The ten hosts with most lines."""
    return syslog.noisiest_hosts(syslog_table(spark, source_dir))


def host_error_gaps(spark, source_dir):
    """Time since the same host's previous error-level line."""
    return syslog.host_error_gaps(syslog_table(spark, source_dir))


def host_sessions(spark, source_dir):
    """Per-host activity sessions split by quiet gaps over 30 minutes."""
    return syslog.host_sessions(syslog_table(spark, source_dir))


def host_ip_history(spark, source_dir):
    """IP addresses each host used, first and last seen."""
    return syslog.host_ip_history(syslog_table(spark, source_dir))


def host_volume_outliers(spark, source_dir):
    """Hours where a host sent more than mean + 3 standard deviations of its hourly lines."""
    return syslog.host_volume_outliers(syslog_table(spark, source_dir))


def distinct_sources_per_host(spark, source_dir):
    """Distinct firewall source addresses per host and UTC day."""
    return syslog.distinct_sources_per_host_day(syslog_table(spark, source_dir))


def top_message_ips(spark, source_dir):
    """Most-mentioned firewall source addresses."""
    return syslog.top_message_ips(syslog_table(spark, source_dir))


def logs_from_ids_indicators(spark, source_dir):
    """Lines whose host IP is an active IP indicator."""
    active = _active(spark, source_dir, threat_intel.IP_TYPES)
    return syslog.logs_from_indicator_hosts(syslog_table(spark, source_dir), active)


def syslog_message_ioc_hits(spark, source_dir):
    """Lines whose message mentions an IPv4 address that is an active IP indicator."""
    active = _active(spark, source_dir, threat_intel.IP_TYPES)
    return syslog.message_indicator_hits(syslog_table(spark, source_dir), active)


def redelivered_syslog_changes(spark, source_dir):
    """Lines sent in more than one export and which fields the last copy changed."""
    return syslog.redelivered_changes(_read(spark, source_dir, "syslog_lines"))


def failed_login_sources(spark, source_dir):
    """Addresses that failed to log in, and how widely and how fast they tried."""
    return syslog.failed_login_sources(_read(spark, source_dir, "syslog_lines"))


def logins_after_failures(spark, source_dir):
    """Accepted logins that follow several failed ones for the same account or from the same address."""
    return syslog.logins_after_failures(_read(spark, source_dir, "syslog_lines"))


def syslog_message_templates(spark, source_dir):
    """Message patterns per program, with how common and how new each is."""
    return syslog.message_templates(_read(spark, source_dir, "syslog_lines"))


def delivery_quality(spark, source_dir):
    """Per syslog delivery: size, keys, unparseable times, keys inserted versus updated."""
    return syslog.delivery_quality(_read(spark, source_dir, "syslog_lines"))


def syslog_quarantine(spark, source_dir):
    """Lines that cannot be keyed or timed, with every failing check, written apart."""
    path = new_run_folder(spark, "quarantine") + "/syslog_quarantine"
    return syslog.quarantine_syslog(spark, _read(spark, source_dir, "syslog_lines"), path)


def local_time_to_utc(spark, source_dir):
    """The two Muscat wall-clock columns of every line as UTC instants."""
    return syslog.local_times(_read(spark, source_dir, "syslog_lines"))


def dedupe_latest_delivery(spark, source_dir):
    """One syslog line per EventId: the copy from the latest delivery."""
    return dedupe_by_key(_read(spark, source_dir, "syslog_lines"), ["EventId"], latest=["delivered_at", "source_file"])


def upsert_later_deliveries(spark, source_dir, cutoff: str = "2024-03-16 00:00:00"):
    """Merge the lines delivered from ``cutoff`` (UTC) on into a table of the earlier ones."""
    lines = _read(spark, source_dir, "syslog_lines")
    at = F.to_timestamp(F.lit(cutoff + " UTC"), "yyyy-MM-dd HH:mm:ss VV")
    folder = new_run_folder(spark, "upsert")
    target_path = folder + "/syslog"
    create_table(lines.where(F.col("delivered_at") < at), target_path)
    source = dedupe_by_key(lines.where(F.col("delivered_at") >= at), ["EventId"], latest=["delivered_at", "source_file"])
    target = open_table(spark, target_path)
    replace_table(spark, upsert(target, source, ["EventId"]), target_path)
    return open_table(spark, target_path).select(*lines.columns)


def overwrite_with_latest_delivery(spark, source_dir):
    """Load the syslog table, then replace it with the raw rows of the latest delivery."""
    lines = _read(spark, source_dir, "syslog_lines")
    path = new_run_folder(spark, "overwrite") + "/syslog"
    syslog.ingest_syslog(spark, lines, path)
    last = lines.select(F.max(F.struct("delivered_at", "source_file"))).scalar()
    batch = lines.where(F.struct("delivered_at", "source_file") == last)
    overwrite_table(spark, batch, path, overwrite_schema=True)
    return open_table(spark, path).select(*lines.columns)


def rebalance_before_write(spark, source_dir):
    """Write the lines over 6 even files and read them back."""
    path = new_run_folder(spark, "rebalance") + "/syslog_lines"
    return syslog.write_rebalanced(spark, _read(spark, source_dir, "syslog_lines"), path)


def scan_syslog_table(spark, source_dir):
    """Load the syslog table, then open it by path."""
    path = new_run_folder(spark, "scan") + "/syslog"
    syslog.ingest_syslog(spark, _read(spark, source_dir, "syslog_lines"), path)
    return open_table(spark, path).select(*syslog.SYSLOG_TABLE_COLUMNS)


def syslog_pages(spark, source_dir):
    """Store the syslog table in time order as numbered pages, and tell where each begins and ends."""
    path = new_run_folder(spark, "paged") + "/syslog"
    write_pages(spark, syslog_table(spark, source_dir), path, ["TimeGenerated_UTC", "EventId"])
    return page_index(spark.read.parquet(path), ["TimeGenerated_UTC", "EventId"]).select(
        "page", "lines", F.col("first_TimeGenerated_UTC").alias("first_time"), F.col("first_EventId").alias("first_event_id"),
        F.col("last_TimeGenerated_UTC").alias("last_time"), F.col("last_EventId").alias("last_event_id"),
    )


def preview_syslog_table(spark, source_dir):
    """First 20 rows of the syslog table, ordered."""
    return syslog.preview(syslog_table(spark, source_dir), 20)


def scan_parquet(spark, source_dir):
    """The landed syslog lines, read from Parquet."""
    return readers.scan_parquet(spark, source_path(source_dir, "syslog_lines"))


def table_row_counts(spark, source_dir):
    """Rows of each landed source table."""
    return row_counts({t: _read(spark, source_dir, t) for t in SOURCE_TABLES})


# ----------------------------------------------------------- threat intel


def ingest_feeds(spark, source_dir):
    """Feeds table from every usable feed-list response."""
    path = new_run_folder(spark, "feeds") + "/feeds"
    return threat_intel.ingest_feeds(spark, _read(spark, source_dir, "misp_feed_lists"), path)


def _ingest_events(spark, source_dir) -> dict:
    root = new_run_folder(spark, "misp")
    return threat_intel.ingest_events(spark, _read(spark, source_dir, "misp_event_docs"), root)


def ingest_events(spark, source_dir):
    """The events table loaded from event responses."""
    return _ingest_events(spark, source_dir)["events"].select(*threat_intel.EVENT_COLUMNS)


def ingest_event_orgs(spark, source_dir):
    """The table of owning organisations loaded from event responses."""
    return _ingest_events(spark, source_dir)["orgs"].select(*threat_intel.ORG_COLUMNS)


def ingest_event_orgcs(spark, source_dir):
    """The table of creating organisations loaded from event responses."""
    return _ingest_events(spark, source_dir)["orgcs"].select(*threat_intel.ORG_COLUMNS)


def ingest_event_attributes(spark, source_dir):
    """The attributes table loaded from event responses."""
    return _ingest_events(spark, source_dir)["attributes"].select(*threat_intel.ATTRIBUTE_COLUMNS)


def threat_intel_daily_loads(spark, source_dir):
    """Merge each day's responses into the tables of the days before, and log what each load inserted and updated."""
    root = new_run_folder(spark, "daily")
    return threat_intel.daily_loads(spark, _read(spark, source_dir, "misp_feed_lists"), _read(spark, source_dir, "misp_event_docs"), root)


def parse_feed_lists(spark, source_dir):
    """One row per feed listed by each usable response."""
    return threat_intel.feed_rows(_read(spark, source_dir, "misp_feed_lists"))


def feed_list_changes(spark, source_dir):
    """Feeds added, removed or changed between consecutive feed lists."""
    return threat_intel.feed_list_changes(_read(spark, source_dir, "misp_feed_lists"))


def parse_event_documents(spark, source_dir):
    """One row per event response, with its validity and main fields."""
    return threat_intel.parsed_event_documents(_read(spark, source_dir, "misp_event_docs"))


def event_doc_rejects(spark, source_dir):
    """Responses that yield no event, with the reason, written apart."""
    path = new_run_folder(spark, "misp-rejects") + "/event_doc_rejects"
    return threat_intel.write_event_doc_rejects(spark, _read(spark, source_dir, "misp_event_docs"), path)


def event_feed_links(spark, source_dir):
    """Feeds listed in each event's latest fetch."""
    return threat_intel.event_feed_links(usable_events(spark, source_dir))


def event_attributes_current(spark, source_dir):
    """Attributes listed in each event's latest fetch."""
    return threat_intel.current_attributes(usable_events(spark, source_dir))


def event_version_history(spark, source_dir):
    """Fetches, versions and attribute counts per event over time."""
    return threat_intel.event_version_history(usable_events(spark, source_dir))


def indicators_by_category_type(spark, source_dir):
    """Live indicators by category and type with subtotals."""
    return threat_intel.indicators_by_category_type(attributes_table(spark, source_dir))


def indicator_value_summary(spark, source_dir):
    """Per indicator value: events, rows, first and last stamp, any IDS flag."""
    return threat_intel.indicator_value_summary(attributes_table(spark, source_dir))


def attribute_daily_new(spark, source_dir):
    """Indicators per day of their own timestamp and category."""
    return threat_intel.attribute_daily_new(attributes_table(spark, source_dir))


def stale_indicators(spark, source_dir):
    """Active indicators not refreshed within 14 days of the newest."""
    return threat_intel.stale_indicators(attributes_table(spark, source_dir))


def events_without_ids_attributes(spark, source_dir):
    """Events with no live IDS-flagged attribute."""
    return threat_intel.events_without_ids_attributes(events_table(spark, source_dir), attributes_table(spark, source_dir))


def feed_event_coverage(spark, source_dir):
    """Per feed: events referencing it, published ones."""
    feeds = threat_intel.feeds_table(_read(spark, source_dir, "misp_feed_lists"))
    return threat_intel.feed_event_coverage(feeds, events_table(spark, source_dir))


def feed_overlap(spark, source_dir):
    """How far each two feeds carry the same indicators."""
    feeds = threat_intel.feeds_table(_read(spark, source_dir, "misp_feed_lists"))
    return threat_intel.feed_overlap(feeds, events_table(spark, source_dir), attributes_table(spark, source_dir))


def indicator_history(spark, source_dir):
    """Every state each indicator had and when it held, written as a table."""
    path = new_run_folder(spark, "history") + "/indicator_history"
    return threat_intel.write_indicator_history(spark, usable_events(spark, source_dir), path)


def ip_blocklist_changes(spark, source_dir):
    """Addresses to add to and remove from the firewall's blocklist each day."""
    return threat_intel.blocklist_changes(threat_intel.indicator_history(usable_events(spark, source_dir)))


def lines_before_blocklisting(spark, source_dir):
    """The log traffic that each address had before it was put on the blocklist."""
    changes = threat_intel.blocklist_changes(threat_intel.indicator_history(usable_events(spark, source_dir)))
    lines = syslog.lines_by_address(syslog.current_lines(_read(spark, source_dir, "syslog_lines")))
    return threat_intel.traffic_before_listing(changes, lines)


def export_events(spark, source_dir):
    """The stored threat-intel tables as one JSON document per event, written one per line."""
    events = usable_events(spark, source_dir)
    documents = threat_intel.event_documents(
        events_table(spark, source_dir), threat_intel.orgs_table(events, "Org"), threat_intel.orgs_table(events, "Orgc"), attributes_table(spark, source_dir)
    )
    return threat_intel.export_events(spark, documents, new_run_folder(spark, "export") + "/events")


def reach_of_flagged_addresses(spark, source_dir):
    """Addresses that an attacker could have reached from flagged ones, and when first."""
    links = reach.connections(syslog.current_lines(_read(spark, source_dir, "syslog_lines")))
    return reach.reached_addresses(links, _active(spark, source_dir, threat_intel.IP_TYPES).where("value <> ''"))


def unflag_own_addresses(spark, source_dir):
    """Write the attributes table, then clear the detection flag of the organisation's own hosts in it."""
    path = new_run_folder(spark, "unflag") + "/attributes"
    create_table(attributes_table(spark, source_dir), path)
    return threat_intel.unflag_addresses(spark, path, _read(spark, source_dir, "syslog_lines").select("Host_IP"))


def org_event_summary(spark, source_dir):
    """Per owning organisation: events, published events, live and IDS attributes."""
    orgs = threat_intel.orgs_table(usable_events(spark, source_dir), "Org")
    return threat_intel.org_event_summary(events_table(spark, source_dir), orgs, attributes_table(spark, source_dir))


def purge_deleted_attributes(spark, source_dir):
    """Write the attributes table, then purge indicators flagged deleted from it."""
    path = new_run_folder(spark, "purge") + "/attributes"
    create_table(attributes_table(spark, source_dir), path)
    return threat_intel.purge_deleted(spark, path)


def correlation_clusters(spark, source_dir):
    """Clusters of events connected by shared indicator values."""
    from lakewarden.operators.components import event_clusters

    events_tbl = events_table(spark, source_dir)
    edges = threat_intel.correlatable(events_tbl, attributes_table(spark, source_dir))
    return event_clusters(events_tbl.select("id"), edges)


def indicator_to_ids_model(spark, source_dir):
    """Train on older indicators' to_ids flags; predictions for the newest ones."""
    from lakewarden.plans.models import to_ids_predictions

    return to_ids_predictions(attributes_table(spark, source_dir), events_table(spark, source_dir))


def sql_paginate(spark, source_dir, page: int = 3, page_size: int = 1000):
    """One page of an ordered result within the route's bounds."""
    attrs = attributes_table(spark, source_dir)
    order = [F.col("attribute_id").try_cast("decimal(38,0)").asc_nulls_last(), F.col("attribute_id").asc()]
    cols = ["attribute_id", "attribute_event_id", "attribute_type", "attribute_value", "attribute_to_ids"]
    return sql.paginate(attrs.select(*cols), page, page_size, order)


# ------------------------------------------------------------ alert stream


def _envelope_stream(spark, source_dir):
    # A file stream takes a folder or a pattern; the pattern fits the table as one file and as a folder of files.
    return alert_stream.read_envelope_stream(spark, source_path(source_dir, "hub_envelopes")[:-1] + "[t]")


def ingest_alert_stream(spark, source_dir):
    """Stream every envelope into the per-type tables and return all written rows."""
    folder = new_run_folder(spark, "alerts")
    run = alert_stream.start_alert_ingest(
        _envelope_stream(spark, source_dir), folder + "/tables", folder + "/_checkpoints",
        rejects_root=folder + "/rejects", available_now=True,
    )
    alert_stream.await_all(run.queries)
    return alert_stream.open_alert_tables(spark, folder + "/tables")


def alert_stream_rejects(spark, source_dir):
    """Envelopes whose body gave no record, from the side output."""
    folder = new_run_folder(spark, "alerts")
    run = alert_stream.start_alert_ingest(
        _envelope_stream(spark, source_dir), folder + "/tables", folder + "/_checkpoints",
        rejects_root=folder + "/rejects", available_now=True,
    )
    alert_stream.await_all(run.queries)
    return alert_stream.open_rejects(spark, folder + "/rejects")


def alert_type_table_read(spark, source_dir, table_name: str = "SecurityIncident"):
    """One record type's table, read by filtering the table root."""
    folder = new_run_folder(spark, "alerts")
    run = alert_stream.start_alert_ingest(
        _envelope_stream(spark, source_dir), folder + "/tables", folder + "/_checkpoints", available_now=True
    )
    alert_stream.await_all(run.queries)
    return alert_stream.read_type_table(spark, folder + "/tables", table_name)


def alert_stream_timed_run(spark, source_dir, duration_s: float = 20.0):
    """Run the alert ingest for ``duration_s`` seconds on the default trigger, then stop it."""
    folder = new_run_folder(spark, "alerts")
    run = alert_stream.start_alert_ingest(
        _envelope_stream(spark, source_dir), folder + "/tables", folder + "/_checkpoints",
        rejects_root=folder + "/rejects",
    )
    alert_stream.run_for(run.queries, duration_s)
    return alerts.distinct_record_types(alert_stream.open_alert_tables(spark, folder + "/tables"))


def alert_counts_by_window(spark, source_dir):
    """Records and distinct source IPs per type in 15-minute windows, late data included."""
    folder = new_run_folder(spark, "windows")
    stateful.use_rocksdb_state(spark)
    q = stateful.start_window_counts(spark, _envelope_stream(spark, source_dir), folder + "/counts",
                                     folder + "/_checkpoint", available_now=True)
    alert_stream.await_all([q])
    return open_table(spark, folder + "/counts")


def stream_dedup_records(spark, source_dir):
    """Ingest that drops redelivered messages."""
    folder = new_run_folder(spark, "dedup")
    stateful.use_rocksdb_state(spark)
    q = stateful.start_dedup_ingest(_envelope_stream(spark, source_dir), folder + "/records",
                                    folder + "/_checkpoint", available_now=True)
    alert_stream.await_all([q])
    return spark.read.parquet(folder + "/records")


def stream_indicator_latest(spark, source_dir):
    """Latest state per external indicator id, merged each micro-batch."""
    folder = new_run_folder(spark, "indicators")
    stateful.use_rocksdb_state(spark)
    q = stateful.start_indicator_latest(spark, _envelope_stream(spark, source_dir), folder + "/indicators",
                                        folder + "/_checkpoint", available_now=True)
    alert_stream.await_all([q])
    return open_table(spark, folder + "/indicators").select(*stateful.INDICATOR_COLUMNS)


def distinct_record_types(spark, source_dir):
    """Record types and their record counts."""
    return alerts.distinct_record_types(alert_records(spark, source_dir))


def tactics_per_day(spark, source_dir):
    """Attack tactics per day."""
    return alerts.tactics_per_day(alert_records(spark, source_dir))


def technique_counts_by_tenant(spark, source_dir):
    """Attack techniques per tenant, with their shares."""
    return alerts.technique_counts_by_tenant(alert_records(spark, source_dir))


def alert_daily_by_tenant(spark, source_dir):
    """Daily records and envelopes per tenant and type."""
    return alerts.daily_by_tenant(alert_records(spark, source_dir))


def alert_owner_workload(spark, source_dir):
    """Open incidents and alerts per analyst."""
    return alerts.owner_workload(alert_records(spark, source_dir))


def late_alert_records(spark, source_dir):
    """Records that arrived more than an hour after they were generated."""
    return alerts.late_records(alert_records(spark, source_dir))


def replayed_envelopes(spark, source_dir):
    """Messages delivered more than once and whether the copies are identical."""
    return alerts.replayed_envelopes(_read(spark, source_dir, "hub_envelopes"))


def envelope_source_counts(spark, source_dir):
    """Messages, records, rejects and bytes per data source."""
    return alerts.envelope_source_counts(_read(spark, source_dir, "hub_envelopes"))


def approx_confidence_quantiles(spark, source_dir):
    """Approximate median and 90th percentile of indicator confidence per threat type."""
    return alerts.confidence_quantiles(alert_records(spark, source_dir))


def ioc_hits_in_alerts(spark, source_dir):
    """Records whose IP, domain, hash or URL is an active indicator of that kind."""
    return alerts.ioc_hits(alert_records(spark, source_dir, with_index=True), _active(spark, source_dir))


def alert_log_context(spark, source_dir):
    """What the logs say about each alert's source address in the day before it."""
    return alerts.log_context(alert_records(spark, source_dir, with_index=True), _read(spark, source_dir, "syslog_lines"))


def alert_field_profile(spark, source_dir):
    """Fields that alert records carry, with their JSON types and since when, declared or not."""
    return profiles.field_profile(_read(spark, source_dir, "hub_envelopes"))


def threat_type_trend(spark, source_dir):
    """The past week of each threat type, day by day, from stored daily summaries."""
    path = new_run_folder(spark, "summaries") + "/threat_types"
    create_table(profiles.daily_summaries(alert_records(spark, source_dir)), path)
    return profiles.trailing_trend(open_table(spark, path))


def stream_ips_without_indicator(spark, source_dir):
    """Stream source IPs that no active indicator lists."""
    return alerts.ips_without_indicator(alert_records(spark, source_dir), _active(spark, source_dir))


def ip_activity_profile(spark, source_dir):
    """Per IP: syslog lines, alert records and indicator events, for IPs in two sources or more."""
    return alerts.ip_activity_profile(
        syslog_table(spark, source_dir), alert_records(spark, source_dir), attributes_table(spark, source_dir)
    )


def indicator_sightings(spark, source_dir):
    """Per active indicator, how often and when its value was seen in syslog and alerts."""
    return alerts.indicator_sightings(
        syslog_table(spark, source_dir), alert_records(spark, source_dir), attributes_table(spark, source_dir)
    )


def alert_indicator_asof(spark, source_dir):
    """Per alert, the latest matching indicator version known at its time."""
    ev = usable_events(spark, source_dir)
    versions = ev.select("fetch_id", "fetched_at", F.explode("e.Attribute").alias("a")).select(
        "fetch_id", "fetched_at", F.col("a.id").alias("attribute_id"), F.col("a.event_id").alias("event_id"),
        F.col("a.to_ids").alias("to_ids"), F.col("a.deleted").alias("deleted"), F.col("a.value").alias("value"),
    )
    return alerts.alert_indicator_asof(alert_records(spark, source_dir), versions)


def serialize_alert_rows(spark, source_dir):
    """Every value JSON-safe by type."""
    from lakewarden.streaming.records import explode_records

    return sql.serialize_rows(explode_records(_read(spark, source_dir, "hub_envelopes")))


def sql_over_lake(spark, source_dir, query: str | None = None):
    """Run a SQL statement over the lake tables registered as views (default: alerts per type and day)."""
    views = {
        "syslog": syslog_table(spark, source_dir),
        "attributes": attributes_table(spark, source_dir),
        "events": events_table(spark, source_dir),
        "alerts": alert_records(spark, source_dir),
    }
    query = query or (
        "SELECT table_name, to_date(TimeGenerated) AS day, count(*) AS records "
        "FROM alerts WHERE TimeGenerated IS NOT NULL GROUP BY table_name, to_date(TimeGenerated)"
    )
    return sql.sql_query(spark, query, views, read_only=True)


# ----------------------------------------------------------------- landing


def scan_by_extension(spark, source_dir):
    """Reader format and compression of every landed file from its suffix."""
    return landing.landed_formats(_read(spark, source_dir, "landed_files"))


def landed_volume_by_format(spark, source_dir):
    """Files, bytes and empty files per day and reader format."""
    return landing.landed_volume_by_format(_read(spark, source_dir, "landed_files"))
