-- uses: syslog_table, alert_records, threat_intel_tables
act AS (
  SELECT DISTINCT attribute_type, lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS value,
    CASE WHEN attribute_type IN ('ip-src', 'ip-dst') THEN 'NetworkSourceIP'
         WHEN attribute_type IN ('domain', 'hostname') THEN 'DomainName'
         WHEN attribute_type IN ('md5', 'sha256') THEN 'FileHashValue'
         WHEN attribute_type = 'url' THEN 'Url' END AS field
  FROM attributes WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE AND attribute_value IS NOT NULL
),
host AS (
  SELECT lower(regexp_replace(Host_IP, '^\s+|\s+$', '', 'g')) AS value, count(*) AS n, min(TimeGenerated_UTC) AS f, max(TimeGenerated_UTC) AS l
  FROM syslog WHERE Host_IP IS NOT NULL GROUP BY 1
),
lines AS (SELECT *, row_number() OVER () AS line_no FROM syslog),
runs AS (SELECT line_no, unnest(regexp_extract_all(Syslog_Message, '[0-9.]+')) AS run FROM lines),
segs AS (SELECT line_no, trim(unnest(regexp_split_to_array(run, '\.{2,}')), '.') AS seg FROM runs),
ips AS (
  SELECT DISTINCT line_no, seg AS ip FROM segs
  WHERE regexp_full_match(seg, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
    AND len(list_filter(string_split(seg, '.'), lambda o: CAST(o AS INTEGER) > 255)) = 0
),
msg AS (
  SELECT i.ip AS value, count(*) AS n, min(l.TimeGenerated_UTC) AS f, max(l.TimeGenerated_UTC) AS l
  FROM ips i JOIN lines l USING (line_no) GROUP BY 1
),
fv AS (
  SELECT 'NetworkSourceIP' AS field, NetworkSourceIP AS raw, TimeGenerated AS t FROM records
  UNION ALL SELECT 'DomainName', DomainName, TimeGenerated FROM records
  UNION ALL SELECT 'FileHashValue', FileHashValue, TimeGenerated FROM records
  UNION ALL SELECT 'Url', Url, TimeGenerated FROM records
),
rec AS (
  SELECT field, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS value, count(*) AS n, min(t) AS f, max(t) AS l
  FROM fv WHERE raw IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT a.attribute_type, a.value, a.attribute_type IN ('ip-src', 'ip-dst') AS is_ip,
    h.n AS hn, h.f AS hf, h.l AS hl, m.n AS mn, m.f AS mf, m.l AS ml, r.n AS rn, r.f AS rf, r.l AS rl
  FROM act a LEFT JOIN host h ON h.value = a.value LEFT JOIN msg m ON m.value = a.value
  LEFT JOIN rec r ON r.field = a.field AND r.value = a.value
)
SELECT attribute_type, value,
  CASE WHEN is_ip THEN coalesce(hn, 0) ELSE 0 END AS syslog_host_lines,
  CASE WHEN is_ip THEN coalesce(mn, 0) ELSE 0 END AS syslog_message_lines,
  coalesce(rn, 0) AS alert_records,
  least(CASE WHEN is_ip THEN hf END, CASE WHEN is_ip THEN mf END, rf) AS first_seen,
  greatest(CASE WHEN is_ip THEN hl END, CASE WHEN is_ip THEN ml END, rl) AS last_seen
FROM j
