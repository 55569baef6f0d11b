-- uses: threat_intel_tables
v AS (
  SELECT json_extract_string(body, '$.Event.id') AS event_id, fetch_id, fetched_at,
    json_extract_string(body, '$.Event.timestamp') AS ts,
    CASE WHEN json_type(body, '$.Event.published') = 'BOOLEAN' THEN json_extract(body, '$.Event.published')::BOOLEAN END AS published,
    CASE WHEN json_type(body, '$.Event.Attribute') = 'ARRAY' THEN json_array_length(body, '$.Event.Attribute') ELSE 0 END AS n
  FROM usable
)
SELECT event_id, count(*) AS fetches, count(DISTINCT ts) AS versions, min(fetched_at) AS first_fetched,
  max(fetched_at) AS last_fetched, CAST(arg_min(n, (fetched_at, fetch_id)) AS INTEGER) AS first_attributes,
  CAST(arg_max(n, (fetched_at, fetch_id)) AS INTEGER) AS last_attributes,
  min(fetched_at) FILTER (WHERE published) AS published_first_seen
FROM v GROUP BY event_id
