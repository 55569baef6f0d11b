-- Feeds listed by each usable feed-list call, and the feeds table (latest call per id).
feed_calls AS (
  SELECT fetch_id, fetched_at, jb AS body FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM misp_feed_lists WHERE status_code = 200)
  WHERE json_type(jb) = 'ARRAY'
),
feed_items AS (SELECT fetch_id, fetched_at, unnest(json_extract(body, '$[*]')) AS item FROM feed_calls),
feed_rows AS (
  SELECT fetch_id, fetched_at, json_extract_string(item, '$.Feed.id') AS id, json_extract_string(item, '$.Feed.name') AS name,
    json_extract_string(item, '$.Feed.url') AS url, json_extract_string(item, '$.Feed.provider') AS provider,
    json_extract_string(item, '$.Feed.source_format') AS source_format,
    CASE WHEN json_type(item, '$.Feed.enabled') = 'BOOLEAN' THEN json_extract(item, '$.Feed.enabled')::BOOLEAN END AS enabled,
    json_extract_string(item, '$.Feed.distribution') AS distribution
  FROM feed_items WHERE json_type(item, '$.Feed') = 'OBJECT'
),
feeds AS (
  SELECT id, name, url, provider, source_format, enabled, distribution FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM feed_rows WHERE id IS NOT NULL) WHERE rn = 1
)
