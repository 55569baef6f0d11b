-- uses: syslog_table, alert_records, threat_intel_tables
h AS (SELECT nullif(lower(regexp_replace(Host_IP, '^\s+|\s+$', '', 'g')), '') AS ip, count(*) AS host_lines FROM syslog GROUP BY 1),
a AS (SELECT nullif(lower(regexp_replace(NetworkSourceIP, '^\s+|\s+$', '', 'g')), '') AS ip, count(*) AS alert_records FROM records GROUP BY 1),
i AS (
  SELECT nullif(lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')), '') AS ip,
    count(DISTINCT attribute_event_id) AS indicator_events, coalesce(bool_or(attribute_to_ids), false) AS ids_flagged
  FROM attributes WHERE attribute_type IN ('ip-src', 'ip-dst') AND attribute_deleted IS NOT TRUE GROUP BY 1
),
u AS (
  SELECT coalesce(h.ip, a.ip, i.ip) AS ip, h.host_lines, a.alert_records, i.indicator_events, i.ids_flagged,
    (h.ip IS NOT NULL)::INT + (a.ip IS NOT NULL)::INT + (i.ip IS NOT NULL)::INT AS present
  FROM (SELECT * FROM h WHERE ip IS NOT NULL) h
  FULL OUTER JOIN (SELECT * FROM a WHERE ip IS NOT NULL) a ON a.ip = h.ip
  FULL OUTER JOIN (SELECT * FROM i WHERE ip IS NOT NULL) i ON i.ip = coalesce(h.ip, a.ip)
)
SELECT ip, coalesce(host_lines, 0) AS host_lines, coalesce(alert_records, 0) AS alert_records,
  coalesce(indicator_events, 0) AS indicator_events, coalesce(ids_flagged, false) AS ids_flagged
FROM u WHERE present >= 2
