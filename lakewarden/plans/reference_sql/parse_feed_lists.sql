calls AS (
  SELECT fetch_id, jb AS body FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM misp_feed_lists WHERE status_code = 200)
  WHERE json_type(jb) = 'ARRAY'
),
items AS (SELECT fetch_id, unnest(json_extract(body, '$[*]')) AS item FROM calls)
SELECT fetch_id, json_extract_string(item, '$.Feed.id') AS id, json_extract_string(item, '$.Feed.name') AS name,
  json_extract_string(item, '$.Feed.url') AS url, json_extract_string(item, '$.Feed.provider') AS provider,
  json_extract_string(item, '$.Feed.source_format') AS source_format,
  CASE WHEN json_type(item, '$.Feed.enabled') = 'BOOLEAN' THEN json_extract(item, '$.Feed.enabled')::BOOLEAN END AS enabled,
  json_extract_string(item, '$.Feed.distribution') AS distribution
FROM items WHERE json_type(item, '$.Feed') = 'OBJECT'
