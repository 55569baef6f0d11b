SELECT * FROM syslog_lines
