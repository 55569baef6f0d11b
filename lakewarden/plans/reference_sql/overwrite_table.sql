SELECT * FROM syslog_lines
WHERE (delivered_at, source_file) = (SELECT max((delivered_at, source_file)) FROM syslog_lines)
