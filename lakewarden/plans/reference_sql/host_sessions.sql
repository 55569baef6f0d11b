-- uses: syslog_table
l AS (
  SELECT lower(regexp_replace(Host_Name, '^\s+|\s+$', '', 'g')) AS host, TimeGenerated_UTC AS t FROM syslog
  WHERE TimeGenerated_UTC IS NOT NULL
),
s AS (
  SELECT host, t,
    CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000 THEN 1 ELSE 0 END AS start
  FROM l WHERE host IS NOT NULL AND host <> '' WINDOW w AS (PARTITION BY host ORDER BY t)
),
n AS (SELECT host, t, sum(start) OVER (PARTITION BY host ORDER BY t, start DESC ROWS UNBOUNDED PRECEDING) AS session_no FROM s)
SELECT host, CAST(session_no AS INTEGER) AS session_no, min(t) AS session_start, max(t) AS session_end, count(*) AS lines
FROM n GROUP BY host, session_no
