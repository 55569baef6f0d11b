-- uses: threat_intel_tables
pe AS (
  SELECT attribute_event_id AS id, count(*) AS n, count(*) FILTER (WHERE attribute_to_ids) AS k
  FROM attributes WHERE attribute_deleted IS NOT TRUE GROUP BY 1
),
po AS (
  SELECT e.org_id, count(*) AS events, count(*) FILTER (WHERE e.published) AS published_events,
    coalesce(sum(pe.n), 0) AS attributes, coalesce(sum(pe.k), 0) AS ids_attributes
  FROM events e LEFT JOIN pe ON pe.id = e.id GROUP BY e.org_id
)
SELECT po.org_id, o.name, po.events, po.published_events, CAST(po.attributes AS BIGINT) AS attributes,
  CAST(po.ids_attributes AS BIGINT) AS ids_attributes
FROM po LEFT JOIN orgs o ON o.id = po.org_id
