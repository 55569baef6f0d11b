SELECT 'syslog_lines' AS table_name, count(*) AS rows, count(*) = 0 AS is_empty FROM syslog_lines
UNION ALL SELECT 'misp_feed_lists', count(*), count(*) = 0 FROM misp_feed_lists
UNION ALL SELECT 'misp_event_docs', count(*), count(*) = 0 FROM misp_event_docs
UNION ALL SELECT 'hub_envelopes', count(*), count(*) = 0 FROM hub_envelopes
UNION ALL SELECT 'landed_files', count(*), count(*) = 0 FROM landed_files
