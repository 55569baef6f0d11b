-- uses: feed_tables
ordered AS (SELECT fetch_id, lag(fetch_id) OVER (ORDER BY fetched_at, fetch_id) AS prev FROM feed_calls),
pairs AS (SELECT * FROM ordered WHERE prev IS NOT NULL),
nw AS (SELECT p.fetch_id, p.prev, r.* EXCLUDE (fetch_id, fetched_at) FROM pairs p JOIN feed_rows r ON r.fetch_id = p.fetch_id),
od AS (SELECT p.fetch_id, p.prev, r.* EXCLUDE (fetch_id, fetched_at) FROM pairs p JOIN feed_rows r ON r.fetch_id = p.prev),
j AS (
  SELECT coalesce(n.fetch_id, o.fetch_id) AS fetch_id, coalesce(n.id, o.id) AS id, n.id IS NOT NULL AS in_new, o.id IS NOT NULL AS in_old,
    list_filter([
      CASE WHEN n.distribution IS DISTINCT FROM o.distribution THEN 'distribution' END,
      CASE WHEN n.enabled IS DISTINCT FROM o.enabled THEN 'enabled' END,
      CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
      CASE WHEN n.provider IS DISTINCT FROM o.provider THEN 'provider' END,
      CASE WHEN n.source_format IS DISTINCT FROM o.source_format THEN 'source_format' END,
      CASE WHEN n.url IS DISTINCT FROM o.url THEN 'url' END], lambda x: x IS NOT NULL) AS diff
  FROM nw n FULL OUTER JOIN od o ON n.fetch_id = o.fetch_id AND n.id = o.id
)
SELECT fetch_id, id,
  CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_old AND in_new THEN diff ELSE [] END AS fields
FROM j WHERE NOT in_old OR NOT in_new OR len(diff) > 0
