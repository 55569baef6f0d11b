"""lakewarden: a PySpark library for a security data lake.

It loads syslog exports, threat-intel REST responses and alert-stream envelopes,
normalises them (clean column names, UTC times, flattened JSON), keeps keyed
tables up to date with set-based upserts, routes streamed records into per-type
tables with Structured Streaming, and answers Spark SQL with paging and
JSON-safe results.  Every function takes and returns DataFrames; nothing is
collected to the driver except bounded pages and single-row aggregates.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
