j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM misp_event_docs),
d AS (
  SELECT *, coalesce(status_code = 200 AND json_type(jb) = 'OBJECT'
    AND json_type(jb, '$.Event') = 'OBJECT' AND json_extract_string(jb, '$.Event.id') IS NOT NULL, false) AS ok
  FROM j
)
SELECT fetch_id, fetched_at, status_code, coalesce(ok, false) AS valid,
  CASE WHEN ok THEN json_extract_string(jb, '$.Event.id') END AS event_id,
  CASE WHEN ok THEN json_extract_string(jb, '$.Event.timestamp') END AS event_timestamp,
  CASE WHEN ok AND json_type(jb, '$.Event.Attribute') = 'ARRAY' THEN CAST(json_array_length(jb, '$.Event.Attribute') AS INTEGER) END AS attributes,
  CASE WHEN ok AND json_type(jb, '$.Event.Feed') = 'ARRAY' THEN CAST(json_array_length(jb, '$.Event.Feed') AS INTEGER) END AS feeds,
  CASE WHEN ok THEN json_extract_string(jb, '$.Event.Org.id') END AS org_id
FROM d
