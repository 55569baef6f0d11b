"""Threat intelligence: feed lists and event documents into keyed tables.

Loading rule.  Responses apply in order of ``fetched_at`` then ``fetch_id``;
each table is upserted on its key, so every key ends with the values of the
latest usable response that carried it, and keys that later responses omit
keep their older rows.  That is a "latest row per key" aggregation over all
usable responses, which ``latest_per_key`` computes in one map-side-combined
pass instead of one table rewrite per response.

Tables (key in brackets): feeds [id], events [id], orgs [id], orgcs [id],
attributes [attribute_id].  Each is written as its own commit.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.functions.text import host_key, norm, norm_nonempty
from lakewarden.functions.times import MICROS_PER_DAY, utc_date, whole_epoch_seconds
from lakewarden.operators.dedupe import latest_per_key
from lakewarden.operators.layout import ATTRIBUTE_WRITE_PARTITIONS, FEED_WRITE_PARTITIONS, cached
from lakewarden.operators.merge import upsert
from lakewarden.operators.parts import merge_parts, stored_by
from lakewarden.operators.sequences import previous_row
from lakewarden.operators.writes import create_table, replace_table
from lakewarden.session import new_run_folder
from lakewarden.sources.documents import (
    ATTRIBUTE_FIELDS,
    EVENT_SCALARS,
    is_json,
    parse_event_docs,
    parse_feed_lists,
)
from lakewarden.sources.tables import open_table, table_exists

FEED_COLUMNS = ["id", "name", "url", "provider", "source_format", "enabled", "distribution"]
EVENT_COLUMNS = ["id", "orgc_id", "org_id", "feed_id"] + [n for n, _ in EVENT_SCALARS[3:]]
ORG_COLUMNS = ["id", "name", "uuid", "local"]
ATTRIBUTE_COLUMNS = [f"attribute_{n}" for n, _ in ATTRIBUTE_FIELDS]
ORDER = ["fetched_at", "fetch_id"]

# Indicator types that hold IP addresses.
IP_TYPES = ("ip-src", "ip-dst")


def _load(spark: SparkSession, rows: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Create the table at ``path``, or merge ``rows`` into what earlier loads left there."""
    if table_exists(spark, path):
        replace_table(spark, upsert(open_table(spark, path), rows, [key]), path, partitions)
    else:
        create_table(rows, path, partitions)


# ------------------------------------------------------------------ feeds


def feed_rows(calls: DataFrame) -> DataFrame:
    """Every listed feed of every usable call (``fetch_id`` first, then the feed fields)."""
    return parse_feed_lists(calls).select("fetch_id", *FEED_COLUMNS)


def feeds_table(calls: DataFrame) -> DataFrame:
    """The feeds table after applying all usable calls in order."""
    rows = parse_feed_lists(calls).where(F.col("id").isNotNull())
    return latest_per_key(rows, ["id"], ORDER + ["id"]).select(*FEED_COLUMNS)


def feed_list_changes(calls: DataFrame) -> DataFrame:
    """Added, removed and changed feeds between consecutive usable feed-list calls.

    Each usable call is paired with the usable call before it (by fetched_at,
    then fetch_id), then the two feed sets are compared with a full outer join
    on (call, feed id).
    """
    usable_calls = (
        calls.where((F.col("status_code") == 200) & F.coalesce(F.json_array_length("body").isNotNull(), F.lit(False)))
        .select("fetch_id", "fetched_at")
    )
    pairs = previous_row(usable_calls, ["fetched_at", "fetch_id"], ["fetch_id"]).select(
        "fetch_id", F.col("prev_fetch_id")
    ).where(F.col("prev_fetch_id").isNotNull())
    feeds = feed_rows(calls)
    compare = [c for c in FEED_COLUMNS if c != "id"]
    later = pairs.join(feeds, "fetch_id").select(
        "fetch_id", "prev_fetch_id", "id", *[F.col(c).alias("new_" + c) for c in compare], F.lit(True).alias("in_new")
    )
    earlier = pairs.join(feeds.withColumnRenamed("fetch_id", "prev_fetch_id"), "prev_fetch_id").select(
        "fetch_id", "prev_fetch_id", "id", *[F.col(c).alias("old_" + c) for c in compare], F.lit(True).alias("in_old")
    )
    both = later.join(earlier, ["fetch_id", "prev_fetch_id", "id"], "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col("new_" + c).eqNullSafe(F.col("old_" + c)), F.lit(c)) for c in sorted(compare)])
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    out = both.select(
        "fetch_id", "id", change.alias("change"),
        F.when(F.col("in_old").isNotNull() & F.col("in_new").isNotNull(), differing)
        .otherwise(F.array().cast("array<string>")).alias("fields"),
    )
    return out.where(F.col("change").isNotNull())


def ingest_feeds(spark: SparkSession, calls: DataFrame, table_path: str) -> DataFrame:
    """Load feed lists into the feeds table (4 partitions) and return it.

    Later calls of the same service are merged by loading them into the same table.
    """
    _load(spark, feeds_table(calls), table_path, "id", FEED_WRITE_PARTITIONS)
    return open_table(spark, table_path)


# ----------------------------------------------------------------- events


def usable_events(docs: DataFrame) -> DataFrame:
    """(fetch_id, fetched_at, Event) of every usable event-view response."""
    parsed = parse_event_docs(docs)
    return parsed.where("usable").select("fetch_id", "fetched_at", F.col("doc.Event").alias("e"))


def event_rows(events: DataFrame) -> DataFrame:
    """One events-table row per usable response (before keeping the latest per id)."""
    scalars = {n: F.col(f"e.{n}") for n, _ in EVENT_SCALARS}
    cols = [scalars["id"].alias("id"), scalars["orgc_id"].alias("orgc_id"), scalars["org_id"].alias("org_id"),
            F.transform(F.col("e.Feed"), lambda f: f.getField("id")).alias("feed_id")]
    cols += [scalars[n].alias(n) for n, _ in EVENT_SCALARS[3:]]
    return events.select("fetch_id", "fetched_at", *cols)


def org_rows(events: DataFrame, which: str) -> DataFrame:
    """Organisation rows (``Org`` or ``Orgc``) of every usable response."""
    return events.where(F.col(f"e.{which}.id").isNotNull()).select(
        "fetch_id", "fetched_at", *[F.col(f"e.{which}.{c}").alias(c) for c in ORG_COLUMNS]
    )


def attribute_rows(events: DataFrame) -> DataFrame:
    """Attribute rows of every usable response, with their position in the array."""
    exploded = events.select("fetch_id", "fetched_at", F.posexplode("e.Attribute").alias("pos", "a"))
    return exploded.where(F.col("a.id").isNotNull()).select(
        "fetch_id", "fetched_at", "pos", *[F.col(f"a.{n}").alias(f"attribute_{n}") for n, _ in ATTRIBUTE_FIELDS]
    )


def events_table(events: DataFrame) -> DataFrame:
    return latest_per_key(event_rows(events), ["id"], ORDER).select(*EVENT_COLUMNS)


def orgs_table(events: DataFrame, which: str = "Org") -> DataFrame:
    return latest_per_key(org_rows(events, which), ["id"], ORDER).select(*ORG_COLUMNS)


def attributes_table(events: DataFrame) -> DataFrame:
    rows = attribute_rows(events)
    return latest_per_key(rows, ["attribute_id"], ORDER + ["pos"]).select(*ATTRIBUTE_COLUMNS)


def ingest_events(spark: SparkSession, docs: DataFrame, root: str) -> dict[str, DataFrame]:
    """Split event responses into the events, orgs, orgcs and attributes tables under ``root``.

    The parsed responses are cached while the four tables are written, each as
    its own commit; attributes are spread over 4 partitions.  Tables that earlier
    loads left under ``root`` are merged into, so loads must come in fetch order.
    """
    paths = {name: f"{root}/{name}" for name in ("events", "orgs", "orgcs", "attributes")}
    events = usable_events(docs)
    with cached(events):
        _load(spark, events_table(events), paths["events"], "id")
        _load(spark, orgs_table(events, "Org"), paths["orgs"], "id")
        _load(spark, orgs_table(events, "Orgc"), paths["orgcs"], "id")
        _load(spark, attributes_table(events), paths["attributes"], "attribute_id", ATTRIBUTE_WRITE_PARTITIONS)
    return {name: open_table(spark, p) for name, p in paths.items()}


def load_day(spark: SparkSession, calls: DataFrame, docs: DataFrame, root: str, parts: int) -> dict[str, tuple[int, int]]:
    """Merge one day's responses into the five tables under ``root``; keys inserted and updated per table.

    Tables are kept in parts by a hash of their key, so a day rewrites only what it touches.
    They do not depend on each other and are merged side by side.
    """
    events = usable_events(docs)
    with cached(events):
        batches = {
            "feeds": (feeds_table(calls), "id"), "events": (events_table(events), "id"), "orgs": (orgs_table(events, "Org"), "id"),
            "orgcs": (orgs_table(events, "Orgc"), "id"), "attributes": (attributes_table(events), "attribute_id"),
        }

        def merge(name: str) -> tuple[int, int]:
            batch, key = batches[name]
            log = merge_parts(spark, batch.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")), f"{root}/{name}", key, "part")
            return sum(inserted for _, inserted, _, _ in log), sum(replaced for _, _, replaced, _ in log)

        with ThreadPoolExecutor(len(batches)) as pool:
            return dict(zip(batches, pool.map(merge, batches)))


def daily_loads(spark: SparkSession, calls: DataFrame, docs: DataFrame, root: str, parts: int = 4) -> DataFrame:
    """Load the responses day by day, in order, into new tables under ``root``, and log every load."""
    day = utc_date(F.col("fetched_at"))
    days = calls.select(day.alias("day")).union(docs.select(day)).distinct().orderBy("day").collect()
    log, rows = [], Counter()
    with stored_by(docs.withColumn("day", day), "day") as docs_of:
        for (date,) in days:
            for name, (inserted, updated) in load_day(spark, calls.where(day == date), docs_of(date), root, parts).items():
                rows[name] += inserted
                log.append((date, name, inserted, updated, rows[name]))
    return spark.createDataFrame(log, "load_date date, table_name string, inserted long, updated long, rows_after long")


def latest_usable_events(events: DataFrame) -> DataFrame:
    """For each event id, its latest usable response (fetched_at, then fetch_id)."""
    keyed = events.select(F.col("e.id").alias("event_id"), "fetch_id", "fetched_at", "e")
    return latest_per_key(keyed, ["event_id"], ORDER)


def event_feed_links(events: DataFrame) -> DataFrame:
    """Feeds listed by each event's latest usable response."""
    latest = latest_usable_events(events)
    return latest.select("event_id", F.explode("e.Feed").alias("f")).select(
        "event_id", *[F.col(f"f.{c}").alias(c) for c in
                      ("id", "name", "url", "provider", "source_format", "lookup_visible", "event_uuids")]
    )


def current_attributes(events: DataFrame) -> DataFrame:
    """Attributes as listed in each event's latest usable response."""
    latest = latest_usable_events(events)
    return latest.select(F.explode("e.Attribute").alias("a")).where(F.col("a.id").isNotNull()).select(
        *[F.col(f"a.{n}").alias(f"attribute_{n}") for n, _ in ATTRIBUTE_FIELDS]
    )


def parsed_event_documents(docs: DataFrame) -> DataFrame:
    """One row per response with validity and a few parsed fields."""
    p = parse_event_docs(docs)
    e = F.col("doc.Event")
    v = F.col("usable")
    return p.select(
        "fetch_id", "fetched_at", "status_code", v.alias("valid"),
        F.when(v, e.getField("id")).alias("event_id"),
        F.when(v, e.getField("timestamp")).alias("event_timestamp"),
        F.when(v, F.size(e.getField("Attribute"))).cast("int").alias("attributes"),
        F.when(v, F.size(e.getField("Feed"))).cast("int").alias("feeds"),
        F.when(v, e.getField("Org").getField("id")).alias("org_id"),
    ).withColumn("attributes", F.when(F.col("attributes") >= 0, F.col("attributes"))).withColumn(
        "feeds", F.when(F.col("feeds") >= 0, F.col("feeds"))
    )


def event_doc_rejects(docs: DataFrame) -> DataFrame:
    """Responses that yield no event, with the first failing reason."""
    p = parse_event_docs(docs)
    body = F.col("body")
    reason = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(body.isNull() | (body == ""), F.lit("empty_body"))
        .when(~is_json(body), F.lit("malformed_json"))
        .otherwise(F.lit("no_event"))
    )
    return p.where(~F.col("usable")).select("fetch_id", "requested_event_id", "status_code", reason.alias("reason"))


def write_event_doc_rejects(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    create_table(event_doc_rejects(docs), path)
    return open_table(spark, path)


def event_version_history(events: DataFrame) -> DataFrame:
    """Per event: fetches, versions, first/last fetch and attribute counts, first published fetch."""
    rows = events.select(
        F.col("e.id").alias("event_id"), "fetch_id", "fetched_at",
        F.col("e.timestamp").alias("ts"), F.col("e.published").alias("published"),
        F.coalesce(F.size("e.Attribute"), F.lit(0)).alias("n_attr"),
    ).withColumn("n_attr", F.when(F.col("n_attr") < 0, 0).otherwise(F.col("n_attr")))
    order = F.struct("fetched_at", "fetch_id")
    return rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("ts").alias("versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min_by("n_attr", order).cast("int").alias("first_attributes"),
        F.max_by("n_attr", order).cast("int").alias("last_attributes"),
        F.min(F.when(F.col("published"), F.col("fetched_at"))).alias("published_first_seen"),
    )


# ------------------------------------------------------- indicator analytics


def live(attributes: DataFrame) -> DataFrame:
    """Attributes not flagged deleted."""
    return attributes.where(~F.coalesce(F.col("attribute_deleted"), F.lit(False)))


def active_indicators(attributes: DataFrame, types=None) -> DataFrame:
    """Attributes flagged for IDS and not deleted, with the normalised ``value``."""
    act = live(attributes).where(F.col("attribute_to_ids").eqNullSafe(True))
    if types is not None:
        act = act.where(F.col("attribute_type").isin(*types))
    return act.withColumn("value", norm(F.col("attribute_value")))


def indicators_by_category_type(attributes: DataFrame) -> DataFrame:
    """Live indicators by (category, type), with per-category subtotals and a grand total."""
    a = live(attributes).withColumn("v", norm(F.col("attribute_value")))
    grouped = a.rollup("attribute_category", "attribute_type").agg(
        F.count(F.lit(1)).alias("attributes"),
        F.count_distinct("v").alias("distinct_values"),
        F.count(F.when(F.col("attribute_to_ids").eqNullSafe(True), 1)).alias("ids_flagged"),
        F.grouping_id().alias("gid"),
    )
    # rollup yields grouping ids 0 (category, type), 1 (category) and 3 (total).
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return grouped.select(
        "attribute_category", "attribute_type", level.cast("int").alias("level"),
        "attributes", "distinct_values", "ids_flagged",
    )


def indicator_value_summary(attributes: DataFrame) -> DataFrame:
    """Per (type, normalised value): events, rows, first/last stamp, any IDS flag."""
    a = live(attributes).withColumn("value", norm_nonempty(F.col("attribute_value"))).where(F.col("value").isNotNull())
    ts = whole_epoch_seconds(F.col("attribute_timestamp"))
    return a.groupBy("attribute_type", "value").agg(
        F.count_distinct("attribute_event_id").alias("events"),
        F.count(F.lit(1)).alias("attributes"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.coalesce(F.max(F.col("attribute_to_ids").eqNullSafe(True)), F.lit(False)).alias("any_ids"),
    )


def attribute_daily_new(attributes: DataFrame) -> DataFrame:
    """Attributes per UTC day of their own timestamp and category."""
    ts = whole_epoch_seconds(F.col("attribute_timestamp"))
    a = attributes.withColumn("ts", ts).where(F.col("ts").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).try_cast("int"))
    return a.groupBy(day.alias("day"), "attribute_category").agg(
        F.count(F.lit(1)).alias("attributes"),
        F.count(F.when(F.col("attribute_to_ids").eqNullSafe(True), 1)).alias("ids_flagged"),
        F.count(F.when(F.col("attribute_deleted").eqNullSafe(True), 1)).alias("deleted"),
    )


def stale_indicators(attributes: DataFrame, max_age_days: int = 14) -> DataFrame:
    """Active indicators stamped more than ``max_age_days`` before the newest active one."""
    a = active_indicators(attributes).withColumn("ts", whole_epoch_seconds(F.col("attribute_timestamp"))).where(
        F.col("ts").isNotNull()
    )
    newest = a.select(F.max("ts")).scalar()
    return a.where(newest - F.col("ts") > F.lit(max_age_days * 86400)).select(
        "attribute_id", "attribute_type", "attribute_value", "attribute_event_id",
        ((newest - F.col("ts")) / F.lit(86400.0)).alias("age_days"),
    )


def events_without_ids_attributes(events_tbl: DataFrame, attributes: DataFrame) -> DataFrame:
    """Events with no live attribute flagged for IDS, and their attribute counts."""
    flagged = active_indicators(attributes).select(F.col("attribute_event_id").alias("id")).distinct()
    counts = attributes.groupBy(F.col("attribute_event_id").alias("id")).agg(F.count(F.lit(1)).alias("attributes"))
    return (
        events_tbl.join(flagged, "id", "left_anti")
        .join(counts, "id", "left")
        .select("id", "org_id", "info", "attribute_count", F.coalesce("attributes", F.lit(0)).alias("attributes"))
    )


def feed_event_coverage(feeds: DataFrame, events_tbl: DataFrame) -> DataFrame:
    """Per stored feed: distinct events referencing it and how many are published."""
    refs = events_tbl.select("id", "published", F.explode(F.array_distinct("feed_id")).alias("feed"))
    per_feed = refs.groupBy("feed").agg(
        F.count_distinct("id").alias("events"),
        F.count_distinct(F.when(F.col("published").eqNullSafe(True), F.col("id"))).alias("published_events"),
    )
    return feeds.join(per_feed, feeds["id"] == per_feed["feed"], "left").select(
        feeds["id"], "name", "enabled",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("published_events", F.lit(0)).alias("published_events"),
    )


def feed_overlap(feeds: DataFrame, events_tbl: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per two stored feeds with common indicators: how many they share, and of how many each.

    Indicators are first counted per set of feeds that carry them, so pairs are formed once per set.
    """
    listed = events_tbl.select("id", F.explode(F.array_distinct("feed_id")).alias("feed")).join(
        feeds.select(F.col("id").alias("feed")), "feed", "left_semi"
    )
    indicators = live(attributes).select(
        F.col("attribute_event_id").alias("id"), "attribute_type", norm_nonempty(F.col("attribute_value")).alias("value")
    ).where(F.col("value").isNotNull()).distinct()
    carriers = indicators.join(listed, "id").groupBy("attribute_type", "value").agg(F.sort_array(F.collect_set("feed")).alias("feeds"))
    sets = carriers.groupBy("feeds").agg(F.count(F.lit(1)).alias("n"))
    sizes = sets.select(F.explode("feeds").alias("feed"), "n").groupBy("feed").agg(F.sum("n").alias("size"))
    pairs = (
        sets.select(F.explode("feeds").alias("feed_a"), "feeds", "n").select("feed_a", F.explode("feeds").alias("feed_b"), "n")
        .where("feed_a < feed_b").groupBy("feed_a", "feed_b").agg(F.sum("n").alias("shared"))
    )
    return (
        pairs.join(sizes.select(F.col("feed").alias("feed_a"), F.col("size").alias("indicators_a")), "feed_a")
        .join(sizes.select(F.col("feed").alias("feed_b"), F.col("size").alias("indicators_b")), "feed_b")
        .select("feed_a", "feed_b", "shared", "indicators_a", "indicators_b",
                (F.col("shared") / F.least("indicators_a", "indicators_b")).alias("overlap"))
    )


def indicator_history(events: DataFrame) -> DataFrame:
    """Every state of every indicator, with the fetch times from which and until which it held (NULL: still holds)."""
    versions = latest_per_key(attribute_rows(events), ["attribute_id", "fetched_at"], ["fetch_id", "pos"])
    in_time = Window.partitionBy("attribute_id").orderBy("fetched_at")
    state = F.struct(*ATTRIBUTE_COLUMNS)
    changed = versions.withColumn("before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("before")))
    return changed.select(
        "attribute_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"),
        *[c for c in ATTRIBUTE_COLUMNS if c != "attribute_id"],
    )


def write_indicator_history(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write the history table and return it."""
    create_table(indicator_history(events), path)
    return open_table(spark, path)


def blocklist_changes(history: DataFrame) -> DataFrame:
    """Addresses to add to and remove from a blocklist per UTC day, from the indicators active at the end of each day.

    A period counts from the day it starts to the day before it ends, so one that starts and ends
    on the same day cancels out.
    """
    periods = active_indicators(history, IP_TYPES).where(F.col("value") != "")
    step = lambda time, by: F.struct(utc_date(F.col(time)).alias("day"), F.lit(by).alias("step"))
    steps = periods.select(F.col("value").alias("ip"), F.inline(F.array(step("valid_from", 1), step("valid_to", -1))))
    daily = steps.where(F.col("day").isNotNull()).groupBy("ip", "day").agg(F.sum("step").alias("step"))
    held = daily.withColumn("indicators", F.sum("step").over(Window.partitionBy("ip").orderBy("day")))
    before = F.col("indicators") - F.col("step")
    change = F.when((before == 0) & (F.col("indicators") > 0), "add").when((before > 0) & (F.col("indicators") == 0), "remove")
    return held.select("day", "ip", change.alias("change"), "indicators").where(F.col("change").isNotNull())


def traffic_before_listing(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per address put on the blocklist, the log lines that carried it before, since it was last taken off.

    ``changes`` are ``blocklist_changes``, in force from the end of their day; ``lines`` are log lines by address.
    An address changes once a day at most, so its listings fit in one row.
    """
    in_force = F.timestamp_micros(F.unix_date(F.date_add("day", 1)).cast("long") * MICROS_PER_DAY)
    earlier = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    removed = F.max(F.when(F.col("change") == "remove", in_force)).over(earlier)
    listings = changes.select("ip", "day", "change", in_force.alias("upto"), removed.alias("since")).where("change = 'add'")
    by_address = listings.groupBy("ip").agg(F.collect_list(F.struct("day", "since", "upto")).alias("listings"))
    at = F.col("TimeGenerated_UTC")
    own = F.filter("listings", lambda p: (at < p["upto"]) & F.coalesce(at >= p["since"], F.lit(True)))
    carried = lines.where(at.isNotNull()).select("ip", "TimeGenerated_UTC", host_key(F.col("Host_Name")).alias("host")).join(by_address, "ip")
    return carried.select("ip", "TimeGenerated_UTC", "host", F.explode(F.transform(own, lambda p: p["day"])).alias("day")).groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("host").alias("hosts"), F.min(at).alias("first_line"), F.max(at).alias("last_line")
    )


def event_documents(events_tbl: DataFrame, orgs: DataFrame, orgcs: DataFrame, attributes: DataFrame) -> DataFrame:
    """The stored tables as one JSON document per event, in the form in which the server sends events."""
    fields = F.struct(*[F.col(f"attribute_{n}").alias(n) for n, _ in ATTRIBUTE_FIELDS])
    listed = attributes.groupBy(F.col("attribute_event_id").alias("id")).agg(F.collect_list(fields).alias("Attribute"))
    org = lambda table, name: table.select(F.col("id").alias(f"{name}_key"), F.struct(*ORG_COLUMNS).alias(name))
    found = (
        events_tbl.join(listed, "id", "left")
        .join(org(orgs, "Org"), F.col("org_id") == F.col("Org_key"), "left").join(org(orgcs, "Orgc"), F.col("orgc_id") == F.col("Orgc_key"), "left")
        .withColumn("Attribute", F.coalesce("Attribute", F.array().cast(listed.schema["Attribute"].dataType)))
    )
    feeds = F.transform("feed_id", lambda f: F.struct(f.alias("id"))).alias("Feed")
    event = F.struct(*[n for n, _ in EVENT_SCALARS], feeds, "Org", "Orgc", "Attribute").alias("Event")
    return found.select(F.col("id").alias("event_id"), F.size("Attribute").cast("long").alias("attributes"), F.to_json(F.struct(event)).alias("body"))


def export_events(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Write ``event_documents`` as text files under ``path``, one event per line, and return them."""
    stored = new_run_folder(spark, "documents")
    documents.write.parquet(stored)
    documents = spark.read.parquet(stored)
    documents.select("body").write.text(path)
    return documents


def unflag_addresses(spark: SparkSession, table_path: str, addresses: DataFrame) -> DataFrame:
    """Clear the detection flag of IP indicators that name one of ``addresses`` (first column), and return the table."""
    current = open_table(spark, table_path)
    own = addresses.select(norm_nonempty(F.col(addresses.columns[0])).alias("own")).where(F.col("own").isNotNull()).distinct()
    named = F.col("attribute_type").isin(*IP_TYPES) & F.col("attribute_to_ids") & F.col("own").isNotNull()
    flag = F.when(named, F.lit(False)).otherwise(F.col("attribute_to_ids"))
    updated = current.join(own, norm(F.col("attribute_value")) == F.col("own"), "left").withColumn("attribute_to_ids", flag)
    replace_table(spark, updated.select(*current.columns), table_path, ATTRIBUTE_WRITE_PARTITIONS)
    return open_table(spark, table_path)


def org_event_summary(events_tbl: DataFrame, orgs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per owning organisation: events, published events, live and IDS-flagged attributes."""
    per_event = live(attributes).groupBy(F.col("attribute_event_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_attr"),
        F.count(F.when(F.col("attribute_to_ids").eqNullSafe(True), 1)).alias("n_ids"),
    )
    ev = events_tbl.join(per_event, "id", "left")
    per_org = ev.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("published").eqNullSafe(True), 1)).alias("published_events"),
        F.coalesce(F.sum("n_attr"), F.lit(0)).alias("attributes"),
        F.coalesce(F.sum("n_ids"), F.lit(0)).alias("ids_attributes"),
    )
    names = orgs.select(F.col("id").alias("org_id"), "name")
    return per_org.join(names, "org_id", "left").select(
        "org_id", "name", "events", "published_events", "attributes", "ids_attributes"
    )


def correlatable(events_tbl: DataFrame, attributes: DataFrame) -> DataFrame:
    """(event id, type, normalised value) of every correlatable attribute, distinct."""
    a = attributes.where(
        ~F.coalesce(F.col("attribute_deleted"), F.lit(False))
        & ~F.coalesce(F.col("attribute_disable_correlation"), F.lit(False))
        & ~F.coalesce(F.col("attribute_type") == "text", F.lit(False))
    ).select(F.col("attribute_event_id").alias("id"), F.col("attribute_type").alias("type"),
             norm_nonempty(F.col("attribute_value")).alias("value")).where(F.col("value").isNotNull())
    ok_events = events_tbl.where(~F.coalesce(F.col("disable_correlation"), F.lit(False))).select("id")
    return a.join(ok_events, "id", "left_semi").distinct()


def purge_deleted(spark: SparkSession, table_path: str) -> DataFrame:
    """Remove attributes flagged deleted from the table at ``table_path`` (rewrites it)."""
    current = open_table(spark, table_path)
    replace_table(spark, live(current), table_path, ATTRIBUTE_WRITE_PARTITIONS)
    return open_table(spark, table_path)
