-- uses: syslog_table
r AS (
  SELECT lower(regexp_replace(Host_Name, '^\s+|\s+$', '', 'g')) AS host,
    CAST(TimeGenerated_UTC AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN contains(Syslog_Message, 'SRC=') THEN regexp_extract(Syslog_Message, 'SRC=([^ ]*)', 1) END AS src
  FROM syslog
)
SELECT host, day, count(DISTINCT src) AS approx_sources FROM r
WHERE host IS NOT NULL AND host <> '' AND day IS NOT NULL AND src IS NOT NULL AND src <> '' GROUP BY host, day
