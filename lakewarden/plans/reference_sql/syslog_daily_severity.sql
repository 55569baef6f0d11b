-- uses: syslog_table
SELECT CAST(TimeGenerated_UTC AT TIME ZONE 'UTC' AS DATE) AS day, Severity_Level, count(*) AS lines
FROM syslog GROUP BY ALL
