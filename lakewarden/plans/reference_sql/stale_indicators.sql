-- uses: threat_intel_tables
a AS (
  SELECT *, CASE WHEN regexp_full_match(attribute_timestamp, '-?\d{1,18}') THEN CAST(attribute_timestamp AS BIGINT) END AS ts
  FROM attributes WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE
),
b AS (SELECT * FROM a WHERE ts IS NOT NULL),
n AS (SELECT max(ts) AS newest FROM b)
SELECT attribute_id, attribute_type, attribute_value, attribute_event_id, (newest - ts) / 86400.0 AS age_days
FROM b, n WHERE newest - ts > 1209600
