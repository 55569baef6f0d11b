-- uses: syslog_table
SELECT * FROM syslog
