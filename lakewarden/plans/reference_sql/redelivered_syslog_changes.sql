pf AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY EventId, source_file ORDER BY
      TimeGenerated_Abu_Dhabi_Muscat NULLS FIRST, EventTime_Abu_Dhabi_Muscat NULLS FIRST, Host_Name NULLS FIRST,
      Host_IP NULLS FIRST, Facility NULLS FIRST, Severity_Level NULLS FIRST, Program NULLS FIRST,
      Syslog_Message NULLS FIRST, Rule_ID NULLS FIRST) AS rn
    FROM syslog_lines WHERE EventId IS NOT NULL) WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at, source_file) AS a,
    row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, source_file DESC) AS b,
    count(*) OVER (PARTITION BY EventId) AS deliveries
  FROM pf
),
f AS (SELECT * FROM ranked WHERE a = 1 AND deliveries > 1),
l AS (SELECT * FROM ranked WHERE b = 1 AND deliveries > 1)
SELECT f.EventId, f.deliveries, f.source_file AS first_file, l.source_file AS last_file,
  list_filter([
    CASE WHEN f.Host_IP IS DISTINCT FROM l.Host_IP THEN 'Host_IP' END,
    CASE WHEN f.Host_Name IS DISTINCT FROM l.Host_Name THEN 'Host_Name' END,
    CASE WHEN f.Rule_ID IS DISTINCT FROM l.Rule_ID THEN 'Rule_ID' END,
    CASE WHEN f.Severity_Level IS DISTINCT FROM l.Severity_Level THEN 'Severity_Level' END,
    CASE WHEN f.Syslog_Message IS DISTINCT FROM l.Syslog_Message THEN 'Syslog_Message' END], lambda x: x IS NOT NULL) AS changed
FROM f JOIN l USING (EventId)
