SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, source_file DESC,
    TimeGenerated_Abu_Dhabi_Muscat NULLS FIRST, EventTime_Abu_Dhabi_Muscat NULLS FIRST, Host_Name NULLS FIRST,
    Host_IP NULLS FIRST, Facility NULLS FIRST, Severity_Level NULLS FIRST, Program NULLS FIRST,
    Syslog_Message NULLS FIRST, Rule_ID NULLS FIRST) AS rn
  FROM syslog_lines) WHERE rn = 1
