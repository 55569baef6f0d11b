-- uses: threat_intel_tables
flag AS (SELECT DISTINCT attribute_event_id AS id FROM attributes WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE),
cnt AS (SELECT attribute_event_id AS id, count(*) AS attributes FROM attributes GROUP BY 1)
SELECT e.id, e.org_id, e.info, e.attribute_count, coalesce(c.attributes, 0) AS attributes
FROM events e LEFT JOIN cnt c ON c.id = e.id WHERE e.id NOT IN (SELECT id FROM flag WHERE id IS NOT NULL)
