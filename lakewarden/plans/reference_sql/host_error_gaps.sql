-- uses: syslog_table
e AS (
  SELECT lower(regexp_replace(Host_Name, '^\s+|\s+$', '', 'g')) AS host, EventId, TimeGenerated_UTC
  FROM syslog
  WHERE lower(trim(Severity_Level)) IN ('emergency', 'alert', 'critical', 'error') AND TimeGenerated_UTC IS NOT NULL
),
e2 AS (SELECT * FROM e WHERE host IS NOT NULL AND host <> ''),
t AS (SELECT host, TimeGenerated_UTC, count(*) AS n FROM e2 GROUP BY ALL),
p AS (
  SELECT host, TimeGenerated_UTC,
    CASE WHEN n > 1 THEN TimeGenerated_UTC ELSE lag(TimeGenerated_UTC) OVER (PARTITION BY host ORDER BY TimeGenerated_UTC) END AS prev_time
  FROM t
)
SELECT e2.host, e2.EventId, e2.TimeGenerated_UTC, p.prev_time,
  (epoch_us(e2.TimeGenerated_UTC) - epoch_us(p.prev_time)) / 1e6 AS gap_seconds
FROM e2 JOIN p USING (host, TimeGenerated_UTC)
