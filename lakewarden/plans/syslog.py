"""Syslog: load deliveries into one keyed table, and analyse it.

Loading rule.  Each distinct ``source_file`` is one delivery, applied in order
of ``delivered_at`` then ``source_file``.  The first delivery creates the
table with all its rows.  Every later delivery is reduced to one row per
``EventId`` and upserted (see ``operators.merge``).  Times are converted from
Muscat wall-clock text to UTC and names cleaned on the way in.

Applying N deliveries one by one costs N full-table rewrites.  The result has
a closed form, which ``syslog_table`` computes in one pass whatever N is:

* a key present in the first delivery keeps its row count from that delivery;
  if any later delivery carries the key, every copy takes the values of the
  latest such delivery's row, else the rows stay as first delivered;
* a key absent from the first delivery has one row, from its latest delivery;
* NULL keys never match: the first delivery's NULL-key rows stay and each
  later delivery adds one NULL-key row.

``apply_delivery`` and, for tables kept in parts, ``merge_delivery`` (used by the
file stream) apply one delivery at a time; tests check that all give the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.functions.text import host_key, ipv4_mentions, norm, text_after
from lakewarden.functions.times import (
    MICROS_PER_HOUR,
    is_wall_clock_text,
    local_text_to_instant,
    seconds_between,
    utc_date,
    utc_hour,
)
from lakewarden.operators.dedupe import dedupe_by_key
from lakewarden.operators.layout import SYSLOG_WRITE_PARTITIONS, cached, rebalance
from lakewarden.operators.merge import upsert
from lakewarden.operators.parts import merge_parts, stored_by
from lakewarden.operators.ranges import sums_in_ranges
from lakewarden.operators.sequences import previous_time, session_numbers
from lakewarden.operators.writes import create_table, normalise_batch, replace_table, save_or_merge
from lakewarden.session import folder_exists, new_run_folder, settings
from lakewarden.sources.formats import read_by_extension, read_with_rejects, split_readable
from lakewarden.sources.readers import SYSLOG_EXPORT_SCHEMA
from lakewarden.sources.tables import open_table, table_exists

KEY = "EventId"
DELIVERY = ("delivered_at", "source_file")

# Keys that share a part of a table kept in parts.
KEYS_PER_PART = 10_000

# Columns of the stored syslog table, in order.
SYSLOG_TABLE_COLUMNS = [
    "EventId", "TimeGenerated_UTC", "EventTime_UTC", "Host_Name", "Host_IP", "Facility",
    "Severity_Level", "Program", "Syslog_Message", "Rule_ID", "source_file", "delivered_at",
]

# Severity names that count as error level.
ERROR_LEVELS = ("emergency", "alert", "critical", "error")

# Messages of a failed login; the groups are the account and the address it was tried from.
FAILED_LOGINS = (
    r"^Failed password for (?:invalid user )?([^ ]+) from ([^ ]+) ",
    r"^An account failed to log on\. Account Name: ([^ ]+) Source Network Address: ([^ ]+) ",
)

# Message of an accepted login; the groups are the account and the address it came from.
ACCEPTED_LOGIN = r"^Accepted [^ ]+ for ([^ ]+) from ([^ ]+) "

# A word (text between spaces) with a digit in it.
NUMBERED_WORD = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"

# Fields compared between the first and last delivery of a line.
REDELIVERY_FIELDS = ("Severity_Level", "Syslog_Message", "Rule_ID", "Host_Name", "Host_IP")


def _split_first_delivery(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of the first delivery, rows of all later ones).

    The first delivery is found with one global min (a single-row result) and
    used as a literal, so both halves share one plan shape and Spark can reuse
    their shuffles instead of recomputing them.
    """
    # As microseconds: a Python datetime would be ambiguous where clocks are set back.
    landed = F.unix_micros("delivered_at")
    first = lines.select(F.min(F.struct(landed.alias("landed"), "source_file")).alias("m")).first()["m"]
    if first is None:
        return lines, lines.limit(0)
    is_first = F.coalesce((landed == first["landed"]) & (F.col("source_file") == first["source_file"]), F.lit(False))
    return lines.where(is_first), lines.where(~is_first)


def _later_rows(later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest row per non-NULL key, one NULL-key row per delivery) of later deliveries."""
    latest = dedupe_by_key(later.where(F.col(KEY).isNotNull()), [KEY], latest=list(DELIVERY))
    nulls = dedupe_by_key(later.where(F.col(KEY).isNull()), [KEY, *DELIVERY])
    return latest, nulls


def syslog_table(lines: DataFrame) -> DataFrame:
    """The syslog table after all deliveries in ``lines``, computed in one pass.

    Later deliveries are reduced to one row per key on their raw text (ties
    broken by the raw columns compared as text), then every row is normalised.
    """
    first, later = _split_first_delivery(lines)
    latest, nulls = _later_rows(later)
    merged = upsert(first, latest, [KEY]).unionByName(nulls)
    table = normalise_batch(merged)
    return table.select(*[c for c in SYSLOG_TABLE_COLUMNS if c in table.columns])


def ingest_syslog(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Load all deliveries into the table at ``table_path`` and return it.

    The first delivery creates the table if there is none; all later deliveries,
    each reduced to one row per key, are merged in one upsert and written through
    a staging copy.  Rows are spread over 6 partitions before each write.
    """
    later = lines
    if not table_exists(spark, table_path):
        first, later = _split_first_delivery(lines)
        create_table(normalise_batch(first), table_path, SYSLOG_WRITE_PARTITIONS)
    latest, nulls = _later_rows(later)
    target = open_table(spark, table_path)
    merged = upsert(target, normalise_batch(latest), [KEY]).unionByName(normalise_batch(nulls))
    replace_table(spark, merged, table_path, SYSLOG_WRITE_PARTITIONS)
    return open_table(spark, table_path).select(*SYSLOG_TABLE_COLUMNS)


def load_landed_files(spark: SparkSession, paths: Iterable[str], table_path: str, schema=SYSLOG_EXPORT_SCHEMA) -> dict:
    """Load one delivery of landed files, of one or several formats, into the syslog table.

    The suffix of each file picks its reader; ``schema`` names the columns of the files.
    """
    return apply_delivery(spark, read_by_extension(spark, paths, schema=schema, options={"xml": {"row_tag": "line"}}), table_path)


def load_landed_deliveries(spark: SparkSession, paths: Iterable[str], table_path: str, schema=SYSLOG_EXPORT_SCHEMA) -> dict[str, list[str]]:
    """Load landed files of any formats, each a delivery of its own, into the syslog table.

    The files' rows name their delivery and its time, so files may be given in any order.
    Returns the paths ``loaded``, and those ``unsupported``, which change nothing.
    """
    readable, unsupported = split_readable(paths)
    if readable:
        options = {"csv": {"multiline": True}, "xml": {"row_tag": "line"}}
        with cached(read_by_extension(spark, readable, schema=schema, options=options)) as lines:  # so each file is parsed once
            ingest_syslog(spark, lines, table_path)
    return {"loaded": readable, "unsupported": unsupported}


def load_damaged_exports(spark: SparkSession, paths: Iterable[str], table_path: str, rejects_path: str) -> DataFrame:
    """Load text exports that may hold broken lines: intact lines go to the syslog table, broken ones to a table of their own.

    A line is broken if it lacks columns or holds text where a number or time belongs.
    Returns the rejects: ``file_name`` and ``raw_line``, the line as it stands there.
    """
    parsed = read_with_rejects(spark, paths, SYSLOG_EXPORT_SCHEMA, options={"csv": {"multiline": True}})
    stored = new_run_folder(spark, "parsed")
    parsed.write.parquet(stored)
    parsed = spark.read.parquet(stored)
    create_table(parsed.where("raw_line IS NOT NULL").select("file_name", "raw_line"), rejects_path)
    ingest_syslog(spark, parsed.where("raw_line IS NULL").drop("file_name", "raw_line"), table_path)
    return open_table(spark, rejects_path)


def merge_delivery(
    spark: SparkSession, delivery: DataFrame, table_path: str, keys_per_part: int = KEYS_PER_PART, log: bool = True
) -> list[tuple]:
    """Apply one delivery to a table kept in parts by key; with ``log``, (part, inserted, replaced, rows after) per touched part."""
    if folder_exists(spark, table_path):
        delivery = dedupe_by_key(delivery, [KEY])
    batch = normalise_batch(delivery).withColumn("part", F.floor(F.col(KEY) / keys_per_part))
    return merge_parts(spark, batch, table_path, KEY, "part", log)


def merge_deliveries(spark: SparkSession, lines: DataFrame, table_path: str, keys_per_part: int = KEYS_PER_PART) -> DataFrame:
    """Apply every delivery in order to a table kept in parts by key, and log per delivery what changed in which part."""
    order = lines.groupBy("source_file").agg(F.min(F.unix_micros("delivered_at")).alias("at")).orderBy("at", "source_file").collect()
    log = []
    with stored_by(lines, "source_file") as rows_of:
        for name, _ in order:
            log += [(name, *change) for change in merge_delivery(spark, rows_of(name), table_path, keys_per_part)]
    return spark.createDataFrame(log, "source_file string, part long, inserted long, replaced long, rows_after long")


def apply_delivery(spark: SparkSession, delivery: DataFrame, table_path: str) -> dict:
    """Apply one delivery: create the table, or dedupe by key and upsert."""
    return save_or_merge(
        spark, delivery, table_path, keys=[KEY], partitions=SYSLOG_WRITE_PARTITIONS
    )


# ---------------------------------------------------------------- analytics


def daily_severity(table: DataFrame) -> DataFrame:
    """Lines per UTC day and severity as stored (NULLs are their own groups)."""
    return table.groupBy(utc_date(F.col("TimeGenerated_UTC")).alias("day"), "Severity_Level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def noisiest_hosts(table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with most lines (host trimmed and lower-cased)."""
    counts = (
        table.select(host_key(F.col("Host_Name")).alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = counts.orderBy(F.desc("lines"), F.asc("host")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("host")))
    return top.select(rank.cast("int").alias("rank"), "host", "lines")


def _error_lines(table: DataFrame) -> DataFrame:
    level = F.lower(F.trim(F.col("Severity_Level")))
    return table.select(
        host_key(F.col("Host_Name")).alias("host"), KEY, "TimeGenerated_UTC", level.alias("level")
    ).where(F.col("level").isin(*ERROR_LEVELS) & F.col("host").isNotNull() & F.col("TimeGenerated_UTC").isNotNull())


def host_error_gaps(table: DataFrame) -> DataFrame:
    """Per error-level line, the time since the same host's previous error-level line.

    A line tied in time with another error line of the host has gap 0.
    """
    errors = _error_lines(table)
    out = previous_time(errors, ["host"], "TimeGenerated_UTC", "prev_time")
    return out.select(
        "host", KEY, "TimeGenerated_UTC", "prev_time",
        seconds_between(F.col("TimeGenerated_UTC"), F.col("prev_time")).alias("gap_seconds"),
    )


def host_sessions(table: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per host, split where lines are more than ``gap_seconds`` apart."""
    lines = table.select(host_key(F.col("Host_Name")).alias("host"), "TimeGenerated_UTC").where(
        F.col("host").isNotNull()
    )
    numbered = session_numbers(lines, ["host"], "TimeGenerated_UTC", gap_seconds)
    return numbered.groupBy("host", "session_no").agg(
        F.min("TimeGenerated_UTC").alias("session_start"),
        F.max("TimeGenerated_UTC").alias("session_end"),
        F.count(F.lit(1)).alias("lines"),
    ).select(F.col("host"), F.col("session_no").cast("int"), "session_start", "session_end", "lines")


def host_ip_history(table: DataFrame) -> DataFrame:
    """Per (host, IP): first and last seen, lines, and the host's number of IPs."""
    ip = F.trim(F.col("Host_IP"))
    rows = table.select(host_key(F.col("Host_Name")).alias("host"), ip.alias("ip"), "TimeGenerated_UTC").where(
        F.col("host").isNotNull() & F.col("ip").isNotNull() & (F.col("ip") != "") & F.col("TimeGenerated_UTC").isNotNull()
    )
    pairs = rows.groupBy("host", "ip").agg(
        F.min("TimeGenerated_UTC").alias("first_seen"),
        F.max("TimeGenerated_UTC").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_host = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("ips_for_host"))
    return pairs.join(per_host, "host").select("host", "ip", "first_seen", "last_seen", "lines", "ips_for_host")


def host_volume_outliers(table: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours in which a host sent more than mean + ``threshold`` standard deviations of its hourly lines.

    Statistics cover every hour from the host's first to its last active hour,
    silent hours counting as 0, so they come from sums over active hours.
    """
    hourly = (
        table.select(host_key(F.col("Host_Name")).alias("host"), utc_hour(F.col("TimeGenerated_UTC")).alias("hour"))
        .where(F.col("host").isNotNull() & F.col("hour").isNotNull())
        .groupBy("host", "hour")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    hours_span = (
        (F.unix_micros(F.max("hour")) - F.unix_micros(F.min("hour"))) / F.lit(3_600_000_000) + F.lit(1)
    ).cast("double")
    stats = hourly.groupBy("host").agg(
        hours_span.alias("span"),
        F.sum(F.col("lines").cast("double")).alias("total"),
        F.sum(F.col("lines").cast("double") * F.col("lines").cast("double")).alias("total_sq"),
    )
    stats = stats.select(
        "host",
        (F.col("total") / F.col("span")).alias("mean"),
        F.sqrt(
            F.greatest(F.col("total_sq") / F.col("span") - (F.col("total") / F.col("span")) ** 2, F.lit(0.0))
        ).alias("stddev"),
    )
    out = hourly.join(stats, "host").where(
        (F.col("stddev") > 0) & (F.col("lines") > F.col("mean") + F.lit(threshold) * F.col("stddev"))
    )
    return out.select(
        "host", "hour", "lines", "mean", "stddev", ((F.col("lines") - F.col("mean")) / F.col("stddev")).alias("z")
    )


def distinct_sources_per_host_day(table: DataFrame, method: str = "exact", rsd: float = 0.02) -> DataFrame:
    """Distinct ``SRC=`` addresses per (host, UTC day).

    ``exact`` deduplicates (host, day, address) with map-side combining and
    counts; ``hll`` uses a HyperLogLog++ sketch of relative error ``rsd``,
    which needs no shuffle of addresses at all.
    """
    rows = table.select(
        host_key(F.col("Host_Name")).alias("host"),
        utc_date(F.col("TimeGenerated_UTC")).alias("day"),
        text_after(F.col("Syslog_Message"), "SRC=").alias("src"),
    ).where(F.col("host").isNotNull() & F.col("day").isNotNull() & F.col("src").isNotNull())
    if method == "hll":
        return rows.groupBy("host", "day").agg(F.approx_count_distinct("src", rsd).alias("approx_sources"))
    return (
        rows.distinct()
        .groupBy("host", "day")
        .agg(F.count(F.lit(1)).alias("approx_sources"))
    )


def top_message_ips(table: DataFrame, n: int = 20, min_share: float = 0.005) -> DataFrame:
    """Most-mentioned ``SRC=`` addresses of firewall (``fwd``) lines.

    Counts are exact (partial aggregation per address), so every address at or
    above ``min_share`` of the firewall lines is found; the top ``n`` of those
    are returned, ranked.
    """
    fw = table.where(F.col("Program") == "fwd")
    total = fw.select(F.count(F.lit(1))).scalar()
    counts = (
        fw.select(text_after(F.col("Syslog_Message"), "SRC=").alias("ip"))
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
        .where(F.col("approx_lines") >= total * F.lit(min_share))
    )
    top = counts.orderBy(F.desc("approx_lines"), F.asc("ip")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("approx_lines"), F.asc("ip")))
    return top.select(rank.cast("int").alias("rank"), "ip", "approx_lines")


def _indicator_values(active_ip_indicators: DataFrame) -> DataFrame:
    """(value, events): distinct events per normalised indicator value."""
    return active_ip_indicators.groupBy("value").agg(F.count_distinct("attribute_event_id").alias("indicator_events"))


def logs_from_indicator_hosts(table: DataFrame, active_ip_indicators: DataFrame) -> DataFrame:
    """Lines whose sending host's IP is an active IP indicator (case and padding ignored)."""
    values = _indicator_values(active_ip_indicators)
    lines = table.select(KEY, "source_file", "Host_Name", "Host_IP", "TimeGenerated_UTC", norm(F.col("Host_IP")).alias("value"))
    return lines.join(values, "value").select(
        KEY, "source_file", "Host_Name", "Host_IP", "TimeGenerated_UTC", "indicator_events"
    )


def message_indicator_hits(table: DataFrame, active_ip_indicators: DataFrame) -> DataFrame:
    """(line, mentioned IPv4 address) pairs where the address is an active IP indicator."""
    values = _indicator_values(active_ip_indicators).withColumnRenamed("indicator_events", "events")
    mentions = table.select(
        KEY, "source_file", host_key(F.col("Host_Name")).alias("host"), "TimeGenerated_UTC",
        F.explode(ipv4_mentions(F.col("Syslog_Message"))).alias("value"),
    )
    return mentions.join(values, "value").select(
        KEY, "source_file", "host", "TimeGenerated_UTC", F.col("value").alias("ip"), "events"
    )


def redelivered_changes(lines: DataFrame) -> DataFrame:
    """Lines sent in more than one export, and which fields the last copy changed."""
    keyed = lines.where(F.col(KEY).isNotNull())
    per_file = dedupe_by_key(keyed, [KEY, "source_file", "delivered_at"])
    order = F.struct("delivered_at", "source_file")
    row = F.struct(*[F.col(c) for c in REDELIVERY_FIELDS])
    agg = per_file.groupBy(KEY).agg(
        F.count_distinct("source_file").alias("deliveries"),
        F.min(F.struct(order.alias("o"), row.alias("r"))).alias("first"),
        F.max(F.struct(order.alias("o"), row.alias("r"))).alias("last"),
    ).where(F.col("deliveries") > 1)
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"first.r.{c}").eqNullSafe(F.col(f"last.r.{c}")), F.lit(c))
                for c in sorted(REDELIVERY_FIELDS)
            ]
        )
    )
    return agg.select(
        KEY, "deliveries",
        F.col("first.o.source_file").alias("first_file"),
        F.col("last.o.source_file").alias("last_file"),
        changed.alias("changed"),
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest copy of every keyed line and all lines without a key, with ``TimeGenerated_UTC``."""
    keyed = dedupe_by_key(lines.where(F.col(KEY).isNotNull()), [KEY], latest=list(DELIVERY))
    time = local_text_to_instant(F.col("TimeGenerated_Abu_Dhabi_Muscat"), "Asia/Muscat")
    return keyed.unionByName(lines.where(F.col(KEY).isNull())).withColumn("TimeGenerated_UTC", time)


def failed_logins(current: DataFrame) -> DataFrame:
    """address, account, host and time of every failed login among ``current_lines``."""
    part = lambda n: F.coalesce(*[F.nullif(F.regexp_extract("Syslog_Message", p, n), F.lit("")) for p in FAILED_LOGINS])
    return current.select(
        part(2).alias("address"), F.lower(part(1)).alias("account"), host_key(F.col("Host_Name")).alias("host"), "TimeGenerated_UTC"
    ).where(F.col("address").isNotNull() & F.col("TimeGenerated_UTC").isNotNull())


def failed_login_sources(lines: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per address that failed to log in: failures, accounts and hosts tried, and the most failures within an hour.

    Failures are counted per address and slot of an hour, each slot with the one after it, so an
    address that sends most of the failures is spread over many tasks.
    """
    failed = failed_logins(current_lines(lines))
    totals = failed.groupBy("address").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("account").alias("accounts"), F.count_distinct("host").alias("hosts"),
        F.min("TimeGenerated_UTC").alias("first_time"), F.max("TimeGenerated_UTC").alias("last_time"),
    )
    span = seconds * 1_000_000
    own_slot = F.col("at") - F.pmod(F.col("at"), F.lit(span))
    times = failed.groupBy("address", F.unix_micros("TimeGenerated_UTC").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    from_here = Window.partitionBy("address", "slot").orderBy("at").rangeBetween(0, span)
    peaks = (
        times.withColumn("slot", F.explode(F.array(own_slot, own_slot - span)))
        .withColumn("within", F.sum("n").over(from_here)).where(F.col("slot") == own_slot)
        .groupBy("address").agg(F.max("within").alias("peak_hour"))
    )
    return totals.join(peaks, "address")


def logins_after_failures(lines: DataFrame, hours: int = 24, failures: int = 3) -> DataFrame:
    """Accepted logins that at least so many failed ones preceded, for the same account or from the same address."""
    current = current_lines(lines)
    failed = failed_logins(current).withColumns({"at": F.unix_micros("TimeGenerated_UTC"), "n": F.lit(1)})
    part = lambda n: F.nullif(F.regexp_extract("Syslog_Message", ACCEPTED_LOGIN, n), F.lit(""))
    accepted = current.select(
        KEY, "TimeGenerated_UTC", host_key(F.col("Host_Name")).alias("host"), F.lower(part(1)).alias("account"), part(2).alias("address"),
        (F.unix_micros("TimeGenerated_UTC") - hours * MICROS_PER_HOUR).alias("low"), (F.unix_micros("TimeGenerated_UTC") - 1).alias("high"),
    ).where("address IS NOT NULL AND low IS NOT NULL")
    for by in ("account", "address"):
        found = sums_in_ranges(accepted, failed, [by], ["n"]).select(by, "low", "high", F.col("n").alias(f"{by}_failures"))
        accepted = accepted.join(found, [by, "low", "high"])
    return accepted.where(F.greatest("account_failures", "address_failures") >= failures).select(
        KEY, "TimeGenerated_UTC", "host", "account", "address", "account_failures", "address_failures"
    )


def lines_by_address(current: DataFrame) -> DataFrame:
    """``current_lines`` once per address they carry, as sender or in the message, in the column ``ip``."""
    carried = F.array_append(F.coalesce(ipv4_mentions(F.col("Syslog_Message")), F.array().cast("array<string>")), norm(F.col("Host_IP")))
    return current.withColumn("ip", F.explode(F.array_distinct(carried))).where("ip <> ''")


def message_templates(lines: DataFrame) -> DataFrame:
    """Per program and message pattern (words with digits become ``*``): lines, hosts, first and last time."""
    template = F.regexp_replace("Syslog_Message", NUMBERED_WORD, "*")
    return current_lines(lines).where(F.col("Syslog_Message").isNotNull()).groupBy("Program", template.alias("template")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(host_key(F.col("Host_Name"))).alias("hosts"),
        F.min("TimeGenerated_UTC").alias("first_seen"), F.max("TimeGenerated_UTC").alias("last_seen"),
    )


def delivery_quality(lines: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct and NULL keys, unparseable times, and keys it inserts or updates.

    A key is inserted by the first delivery (by delivered_at, then source_file)
    that carries it and updated by every later one.  Only grouped aggregations
    and joins on small per-key and per-delivery results are used.
    """
    order = F.struct("delivered_at", "source_file")
    keyed = lines.where(F.col(KEY).isNotNull())
    firsts = keyed.groupBy(KEY).agg(F.min(order).alias("first"))
    keys = keyed.select(KEY, "delivered_at", "source_file").distinct().join(firsts, KEY)
    per_key = keys.groupBy("delivered_at", "source_file").agg(
        F.count(F.when(order == F.col("first"), 1)).alias("inserted_keys"),
        F.count(F.when(order != F.col("first"), 1)).alias("updated_keys"),
    )
    t = F.col("TimeGenerated_Abu_Dhabi_Muscat")
    parsed = local_text_to_instant(t, "Asia/Muscat")
    base = lines.groupBy("source_file", "delivered_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.count(F.when(F.col(KEY).isNull(), 1)).alias("null_keys"),
        F.count(F.when(parsed.isNull(), 1)).alias("bad_times"),
    )
    out = base.join(per_key, ["delivered_at", "source_file"], "left")
    return out.select(
        "source_file", "delivered_at", "rows", "distinct_keys", "null_keys", "bad_times",
        F.coalesce("inserted_keys", F.lit(0)).alias("inserted_keys"),
        F.coalesce("updated_keys", F.lit(0)).alias("updated_keys"),
    )


def quarantine_checks(lines: DataFrame) -> DataFrame:
    """Lines that cannot be keyed or timed, with every failing check listed."""
    t = F.col("TimeGenerated_Abu_Dhabi_Muscat")
    valid_time = is_wall_clock_text(t) & local_text_to_instant(t, "UTC").isNotNull()
    reasons = F.array_compact(
        F.array(
            F.when(F.col(KEY).isNull(), F.lit("null_key")),
            F.when(t.isNotNull() & ~F.coalesce(valid_time, F.lit(False)), F.lit("bad_time")),
            F.when(t.isNull() | (t == ""), F.lit("missing_time")),
        )
    )
    return lines.select(KEY, "source_file", t.alias("time_text"), reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def quarantine_syslog(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the failing lines to their own table, apart from the syslog table."""
    create_table(quarantine_checks(lines), quarantine_path)
    return open_table(spark, quarantine_path)


def local_times(lines: DataFrame) -> DataFrame:
    """EventId, source_file and both Muscat wall-clock columns as UTC instants."""
    return lines.select(
        KEY, "source_file",
        local_text_to_instant(F.col("TimeGenerated_Abu_Dhabi_Muscat"), "Asia/Muscat").alias("TimeGenerated_UTC"),
        local_text_to_instant(F.col("EventTime_Abu_Dhabi_Muscat"), "Asia/Muscat").alias("EventTime_UTC"),
    )


def preview(table: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by EventId (NULL last), source_file, delivered_at."""
    return table.orderBy(F.asc_nulls_last(KEY), F.asc("source_file"), F.asc("delivered_at")).limit(n)


def write_rebalanced(spark: SparkSession, df: DataFrame, path: str, partitions: int = SYSLOG_WRITE_PARTITIONS) -> DataFrame:
    """Write ``df`` (syslog lines) as a table spread over ``partitions`` files and read it back.

    Lines that are alike are dealt one after the other, so that what each task fetches compresses well;
    Spark would otherwise sort them by hash before it deals them.
    """
    with settings(spark, {"spark.sql.execution.sortBeforeRepartition": "false"}):
        alike = df.sortWithinPartitions("Program", "Host_Name", "Syslog_Message")
        rebalance(alike, partitions).write.mode("errorifexists").parquet(path)
    return open_table(spark, path)
