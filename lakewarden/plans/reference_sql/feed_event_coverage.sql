-- uses: feed_tables, threat_intel_tables
refs AS (SELECT DISTINCT id AS event_id, published, unnest(feed_id) AS feed FROM events),
per AS (
  SELECT feed, count(DISTINCT event_id) AS events, count(DISTINCT event_id) FILTER (WHERE published) AS published_events
  FROM refs GROUP BY feed
)
SELECT f.id, f.name, f.enabled, coalesce(p.events, 0) AS events, coalesce(p.published_events, 0) AS published_events
FROM feeds f LEFT JOIN per p ON p.feed = f.id
