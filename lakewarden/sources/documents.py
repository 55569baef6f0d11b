"""Landed threat-intel REST responses: declared schemas and parsing.

Each landed row is one HTTP response (status code and body text).  Bodies are
parsed with ``from_json`` under declared schemas, so a missing field reads as
NULL, a number sent for a text field keeps its digits, and a value of another
type reads as NULL.  Whether the body is JSON at all is checked separately
(``from_json`` alone cannot tell a truncated body from an empty object).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a feed in the feed-list response, as stored in the feeds table.
FEED_FIELDS = "id string, name string, url string, provider string, source_format string, enabled boolean, distribution string"
FEED_ITEM_SCHEMA = f"struct<Feed: struct<{FEED_FIELDS.replace(' string', ':string').replace(' boolean', ':boolean')}>>"

# Organisation object of an event (owner and creator).
ORG_FIELDS = "id:string, name:string, uuid:string, local:boolean"

# Feed object inside an event.
EVENT_FEED_FIELDS = (
    "id:string, name:string, url:string, provider:string, source_format:string, "
    "lookup_visible:boolean, event_uuids:array<string>"
)

# Indicator (attribute) object inside an event.
ATTRIBUTE_FIELDS = [
    ("id", "string"), ("type", "string"), ("category", "string"), ("to_ids", "boolean"),
    ("uuid", "string"), ("event_id", "string"), ("distribution", "string"), ("timestamp", "string"),
    ("comment", "string"), ("sharing_group_id", "string"), ("deleted", "boolean"),
    ("disable_correlation", "boolean"), ("object_id", "string"), ("object_relation", "string"),
    ("first_seen", "string"), ("last_seen", "string"), ("value", "string"),
]

# Scalar fields of an event, in stored order.
EVENT_SCALARS = [
    ("id", "string"), ("orgc_id", "string"), ("org_id", "string"), ("date", "string"),
    ("threat_level_id", "string"), ("info", "string"), ("published", "boolean"), ("uuid", "string"),
    ("attribute_count", "string"), ("analysis", "string"), ("timestamp", "string"),
    ("distribution", "string"), ("proposal_email_lock", "boolean"), ("locked", "boolean"),
    ("publish_timestamp", "string"), ("sharing_group_id", "string"), ("disable_correlation", "boolean"),
    ("extends_uuid", "string"), ("protected", "boolean"), ("event_creator_email", "string"),
]


def _fields(pairs) -> str:
    return ", ".join(f"{n}:{t}" for n, t in pairs)


EVENT_DOC_SCHEMA = (
    "struct<Event: struct<"
    + _fields(EVENT_SCALARS)
    + f", Feed: array<struct<{EVENT_FEED_FIELDS}>>, Org: struct<{ORG_FIELDS}>, Orgc: struct<{ORG_FIELDS}>"
    + f", Attribute: array<struct<{_fields(ATTRIBUTE_FIELDS)}>>>>"
)


def is_json_object(body: Column) -> Column:
    """True when the text is a JSON object; false for invalid JSON or another JSON value."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def is_json_array(body: Column) -> Column:
    """True when the text is a JSON array."""
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def is_json(body: Column) -> Column:
    """True when the text parses as any JSON value."""
    return F.coalesce(F.try_parse_json(body).isNotNull(), F.lit(False))


def parse_elements(elements: Column, schema) -> Column:
    """Parse an array of JSON texts one by one; an element that is no object is NULL and keeps its place.

    ``from_json`` gives NULL for a whole array if one element is of another type.
    """
    return F.transform(elements, lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, schema)))


def parse_event_docs(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``usable`` to landed event-view responses.

    A response is usable when its status is 200, its body is a JSON object and
    ``Event.id`` is present and not NULL.
    """
    body, event = F.col("body"), F.col("doc.Event")
    lists = (("Feed", EVENT_FEED_FIELDS), ("Attribute", _fields(ATTRIBUTE_FIELDS)))
    # Each parse is a column of its own: written into the expressions that use it, it would run again for every field.
    parsed = docs.withColumn("doc", F.from_json(body, EVENT_DOC_SCHEMA))
    # Lists that are missing, or hold an element that is no object, are read again element by element.
    incomplete = event.isNotNull() & (event["Feed"].isNull() | event["Attribute"].isNull())
    elements = F.from_json(body, "Event struct<Feed: array<string>, Attribute: array<string>>")["Event"]
    parsed = parsed.withColumn("elements", F.when(incomplete, elements))
    whole = F.col("doc")
    for name, fields in lists:
        again = parse_elements(F.col(f"elements.{name}"), f"struct<{fields}>")
        whole = whole.withField(f"Event.{name}", F.coalesce(event[name], again))
    usable = (F.col("status_code") == 200) & is_json_object(body) & event["id"].isNotNull()
    return parsed.withColumns({"doc": whole, "usable": F.coalesce(usable, F.lit(False))}).drop("elements")


def parse_feed_lists(calls: DataFrame) -> DataFrame:
    """One row per listed feed of every usable feed-list response (status 200, a JSON array).

    Columns: the call's ``fetch_id`` and ``fetched_at``, then the feed fields.
    """
    body = F.col("body")
    usable = (F.col("status_code") == 200) & is_json_array(body)
    items = calls.where(usable).select(
        "fetch_id", "fetched_at", F.explode(parse_elements(F.from_json(body, "array<string>"), FEED_ITEM_SCHEMA)).alias("item")
    )
    feed_cols = [f.split(" ")[0] for f in FEED_FIELDS.split(", ")]
    return items.where(F.col("item.Feed").isNotNull()).select(
        "fetch_id", "fetched_at", *[F.col(f"item.Feed.{c}").alias(c) for c in feed_cols]
    )
