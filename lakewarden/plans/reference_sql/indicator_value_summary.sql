-- uses: threat_intel_tables
a AS (
  SELECT attribute_type, lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS value, attribute_event_id, attribute_to_ids,
    CASE WHEN regexp_full_match(attribute_timestamp, '-?\d{1,18}') THEN CAST(attribute_timestamp AS BIGINT) END AS ts
  FROM attributes WHERE attribute_deleted IS NOT TRUE
)
SELECT attribute_type, value, count(DISTINCT attribute_event_id) AS events, count(*) AS attributes,
  min(ts) AS first_ts, max(ts) AS last_ts, coalesce(bool_or(attribute_to_ids), false) AS any_ids
FROM a WHERE value IS NOT NULL AND value <> '' GROUP BY attribute_type, value
