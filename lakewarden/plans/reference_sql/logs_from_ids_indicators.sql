-- uses: syslog_table, threat_intel_tables
act AS (
  SELECT lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS value, attribute_event_id FROM attributes
  WHERE attribute_to_ids AND coalesce(attribute_deleted, false) = false AND attribute_type IN ('ip-src', 'ip-dst')
),
v AS (SELECT value, count(DISTINCT attribute_event_id) AS indicator_events FROM act GROUP BY value)
SELECT s.EventId, s.source_file, s.Host_Name, s.Host_IP, s.TimeGenerated_UTC, v.indicator_events
FROM syslog s JOIN v ON lower(regexp_replace(s.Host_IP, '^\s+|\s+$', '', 'g')) = v.value
