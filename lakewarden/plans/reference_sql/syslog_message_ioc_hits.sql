-- uses: syslog_table, threat_intel_tables
-- A mention is a run of digits and dots, split where two or more dots meet and
-- stripped of edge dots, that is exactly four numbers of 1-3 digits, each <= 255.
lines AS (SELECT *, row_number() OVER () AS line_no FROM syslog),
runs AS (SELECT line_no, unnest(regexp_extract_all(Syslog_Message, '[0-9.]+')) AS run FROM lines),
segs AS (SELECT line_no, trim(unnest(regexp_split_to_array(run, '\.{2,}')), '.') AS seg FROM runs),
ips AS (
  SELECT DISTINCT line_no, seg AS ip FROM segs
  WHERE regexp_full_match(seg, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
    AND len(list_filter(string_split(seg, '.'), lambda o: CAST(o AS INTEGER) > 255)) = 0
),
act AS (
  SELECT lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS value, count(DISTINCT attribute_event_id) AS events
  FROM attributes WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE AND attribute_type IN ('ip-src', 'ip-dst')
  GROUP BY 1
)
SELECT l.EventId, l.source_file, nullif(lower(regexp_replace(l.Host_Name, '^\s+|\s+$', '', 'g')), '') AS host,
  l.TimeGenerated_UTC, i.ip, a.events
FROM ips i JOIN act a ON a.value = i.ip JOIN lines l USING (line_no)
