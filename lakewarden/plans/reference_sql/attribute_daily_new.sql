-- uses: threat_intel_tables
a AS (
  SELECT *, CASE WHEN regexp_full_match(attribute_timestamp, '-?\d{1,18}') THEN CAST(attribute_timestamp AS BIGINT) END AS ts
  FROM attributes
)
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, attribute_category, count(*) AS attributes,
  count(*) FILTER (WHERE attribute_to_ids) AS ids_flagged, count(*) FILTER (WHERE attribute_deleted) AS deleted
FROM a WHERE ts IS NOT NULL GROUP BY ALL
