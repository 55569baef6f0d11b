-- uses: threat_intel_tables
a AS (SELECT *, lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS v FROM attributes WHERE attribute_deleted IS NOT TRUE)
SELECT attribute_category, attribute_type, 0 AS level, count(*) AS attributes, count(DISTINCT v) AS distinct_values,
  count(*) FILTER (WHERE attribute_to_ids) AS ids_flagged FROM a GROUP BY attribute_category, attribute_type
UNION ALL
SELECT attribute_category, NULL, 1, count(*), count(DISTINCT v), count(*) FILTER (WHERE attribute_to_ids) FROM a GROUP BY attribute_category
UNION ALL
SELECT NULL, NULL, 2, count(*), count(DISTINCT v), count(*) FILTER (WHERE attribute_to_ids) FROM a
