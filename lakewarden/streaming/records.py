"""Alert-stream envelopes and records: schemas and parsing.

An envelope carries a JSON body ``{"records": [...]}``.  Parsing is stateless,
so the same functions serve a batch DataFrame and a streaming one.  Record
fields are matched by exact name; undeclared fields are dropped (the body
keeps them); a value of the wrong type reads as NULL except that an array or
object sent to a text field becomes its compact JSON text; ``TimeGenerated``
keeps microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.sources.documents import parse_elements

# Columns of a stream envelope, in order.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.StringType()),
        T.StructField("sequenceNumber", T.StringType()),
        T.StructField("enqueuedTime", T.TimestampType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("partitionKey", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("systemProperties", T.MapType(T.StringType(), T.StringType())),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]



def envelopes_from_broker(messages: DataFrame) -> DataFrame:
    """Envelopes from the columns of Spark's Kafka source (key, value, partition, offset, timestamp).

    The offset also serves as the sequence number; the message headers, if the
    source was asked for them, become the properties.
    """
    headers = F.lit(None)
    if "headers" in messages.columns:
        # Of repeated header names the last one counts.
        headers = F.aggregate(
            "headers", F.create_map().cast("map<string,string>"),
            lambda found, h: F.map_concat(
                F.map_filter(found, lambda k, _: k != h["key"]), F.create_map(h["key"], h["value"].cast("string"))
            ),
        )
    values = {
        "body": F.col("value"), "partition": F.col("partition"), "offset": F.col("offset"),
        "sequenceNumber": F.col("offset"), "enqueuedTime": F.col("timestamp"), "partitionKey": F.col("key"),
        "properties": headers,
    }
    return messages.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA])


# Fields of one alert record, in output order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            "AdditionalData",
            T.StructType(
                [
                    T.StructField("alertsCount", T.IntegerType()),
                    T.StructField("bookmarksCount", T.IntegerType()),
                    T.StructField("commentsCount", T.IntegerType()),
                    T.StructField("alertProductNames", T.ArrayType(T.StringType())),
                    T.StructField("tactics", T.ArrayType(T.StringType())),
                    T.StructField("techniques", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField("Action", T.StringType()),
        T.StructField("TimeGenerated", T.TimestampType()),
        T.StructField("Active", T.BooleanType()),
        T.StructField("ConfidenceScore", T.DoubleType()),
        T.StructField("Description", T.StringType()),
        T.StructField("DomainName", T.StringType()),
        T.StructField("ExternalIndicatorId", T.StringType()),
        T.StructField("FileHashType", T.StringType()),
        T.StructField("FileHashValue", T.StringType()),
        T.StructField("NetworkSourceIP", T.StringType()),
        T.StructField("SourceSystem", T.StringType()),
        T.StructField("Tags", T.StringType()),
        T.StructField("TenantId", T.StringType()),
        T.StructField("ThreatType", T.StringType()),
        T.StructField("TrafficLightProtocolLevel", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Url", T.StringType()),
        T.StructField(
            "Owner",
            T.StructType(
                [
                    T.StructField("objectId", T.StringType()),
                    T.StructField("email", T.StringType()),
                    T.StructField("assignedTo", T.StringType()),
                    T.StructField("userPrincipalName", T.StringType()),
                ]
            ),
        ),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
PAYLOAD_SCHEMA = T.StructType([T.StructField("records", T.ArrayType(RECORD_SCHEMA))])

# Table name for records whose Type is NULL or empty.
UNKNOWN_TABLE = "_unknown"

# Schema of the per-type alert tables: envelope, record fields, table name.
ALERT_TABLE_SCHEMA = T.StructType(
    ENVELOPE_SCHEMA.fields + RECORD_SCHEMA.fields + [T.StructField("table_name", T.StringType())]
)


def table_name_for(type_col: Column) -> Column:
    """Per-type table name: spaces become ``_``; NULL or empty Type gives ``_unknown``."""
    return F.when(type_col.isNull() | (type_col == ""), F.lit(UNKNOWN_TABLE)).otherwise(
        F.translate(type_col, " ", "_")
    )


def parse_body(envelopes: DataFrame) -> DataFrame:
    """Add ``payload`` (the parsed body) to envelopes; the body may be text or binary.

    One element that is no object makes the whole array NULL, so such arrays are
    parsed again element by element; their objects keep their places.
    """
    body = F.col("body").cast("string")
    parsed = F.from_json(body, PAYLOAD_SCHEMA)
    elements = F.from_json(body, "records array<string>")["records"]
    records = parse_elements(elements, RECORD_SCHEMA)
    return envelopes.withColumn(
        "payload", F.when(parsed["records"].isNull() & elements.isNotNull(), F.struct(records.alias("records"))).otherwise(parsed)
    )


def explode_records(envelopes: DataFrame, with_index: bool = False) -> DataFrame:
    """One row per record: the 9 envelope columns, the 19 record fields, ``table_name``.

    Envelopes whose body does not parse or has no records give no rows.  With
    ``with_index`` a ``record_index`` column gives the record's position.
    """
    parsed = parse_body(envelopes)
    exploded = parsed.select(
        *[F.col(f"`{c}`") for c in ENVELOPE_COLUMNS],
        F.posexplode(F.col("payload.records")).alias("record_index", "r"),
    ).where(F.col("r").isNotNull())
    cols = [F.col(f"`{c}`") for c in ENVELOPE_COLUMNS] + [F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS]
    cols.append(table_name_for(F.col("r.Type")).alias("table_name"))
    if with_index:
        cols.append(F.col("record_index").cast("int").alias("record_index"))
    return exploded.select(*cols)


def rejected_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose body gave no record, with ``reason``.

    ``unparseable`` for a body that is not JSON; ``no_records`` for JSON
    without a records array or with an empty one.
    """
    parsed = parse_body(envelopes)
    body = F.col("body").cast("string")
    rejected = ~F.coalesce(F.exists("payload.records", lambda r: r.isNotNull()), F.lit(False))
    reason = F.when(F.try_parse_json(body).isNull(), F.lit("unparseable")).otherwise(F.lit("no_records"))
    return parsed.where(rejected).select(
        "partition", "sequenceNumber", "offset", "enqueuedTime", body.alias("body"), reason.alias("reason")
    )
