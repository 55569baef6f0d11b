-- uses: threat_intel_tables
o AS (
  SELECT row_number() OVER (ORDER BY TRY_CAST(attribute_id AS DECIMAL(38, 0)) NULLS LAST, attribute_id) AS position,
    attribute_id, attribute_event_id, attribute_type, attribute_value, attribute_to_ids
  FROM attributes
)
SELECT * FROM o WHERE position BETWEEN 2001 AND 3000
