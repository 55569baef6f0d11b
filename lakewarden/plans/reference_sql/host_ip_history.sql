-- uses: syslog_table
r AS (
  SELECT lower(regexp_replace(Host_Name, '^\s+|\s+$', '', 'g')) AS host, regexp_replace(Host_IP, '^\s+|\s+$', '', 'g') AS ip, TimeGenerated_UTC AS t
  FROM syslog WHERE TimeGenerated_UTC IS NOT NULL
),
p AS (
  SELECT host, ip, min(t) AS first_seen, max(t) AS last_seen, count(*) AS lines FROM r
  WHERE host IS NOT NULL AND host <> '' AND ip IS NOT NULL AND ip <> '' GROUP BY host, ip
)
SELECT *, count(*) OVER (PARTITION BY host) AS ips_for_host FROM p
