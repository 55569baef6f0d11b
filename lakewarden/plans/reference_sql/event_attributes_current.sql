-- uses: threat_intel_tables
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT fetch_id, fetched_at, json_extract_string(body, '$.Event.id') AS eid,
      row_number() OVER (PARTITION BY json_extract_string(body, '$.Event.id') ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT a.* EXCLUDE (fetch_id, fetched_at, pos) FROM attr_rows a JOIN latest l USING (fetch_id)
WHERE a.attribute_id IS NOT NULL
