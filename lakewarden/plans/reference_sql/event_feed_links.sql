-- uses: threat_intel_tables
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT fetch_id, body, json_extract_string(body, '$.Event.id') AS event_id,
      row_number() OVER (PARTITION BY json_extract_string(body, '$.Event.id') ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM usable) WHERE rn = 1
),
f AS (
  SELECT event_id, unnest(json_extract(body, '$.Event.Feed[*]')) AS el FROM latest
  WHERE json_type(body, '$.Event.Feed') = 'ARRAY'
)
SELECT event_id, json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name,
  json_extract_string(el, '$.url') AS url, json_extract_string(el, '$.provider') AS provider,
  json_extract_string(el, '$.source_format') AS source_format,
  CASE WHEN json_type(el, '$.lookup_visible') = 'BOOLEAN' THEN json_extract(el, '$.lookup_visible')::BOOLEAN END AS lookup_visible,
  CASE WHEN json_type(el, '$.event_uuids') = 'ARRAY' THEN json_extract_string(el, '$.event_uuids[*]') END AS event_uuids
FROM f WHERE json_type(el) = 'OBJECT'
