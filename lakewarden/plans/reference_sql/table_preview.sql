-- uses: syslog_table
SELECT * FROM syslog ORDER BY EventId NULLS LAST, source_file, delivered_at LIMIT 20
