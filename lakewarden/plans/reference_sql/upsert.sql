tgt AS (SELECT * FROM syslog_lines WHERE delivered_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, source_file DESC,
      TimeGenerated_Abu_Dhabi_Muscat NULLS FIRST, EventTime_Abu_Dhabi_Muscat NULLS FIRST, Host_Name NULLS FIRST,
      Host_IP NULLS FIRST, Facility NULLS FIRST, Severity_Level NULLS FIRST, Program NULLS FIRST,
      Syslog_Message NULLS FIRST, Rule_ID NULLS FIRST) AS rn
    FROM syslog_lines WHERE delivered_at >= TIMESTAMPTZ '2024-03-16 00:00:00+00') WHERE rn = 1
)
SELECT CASE WHEN s.EventId IS NULL THEN t.EventId ELSE s.EventId END AS EventId,
  CASE WHEN s.EventId IS NULL THEN t.TimeGenerated_Abu_Dhabi_Muscat ELSE s.TimeGenerated_Abu_Dhabi_Muscat END AS TimeGenerated_Abu_Dhabi_Muscat,
  CASE WHEN s.EventId IS NULL THEN t.EventTime_Abu_Dhabi_Muscat ELSE s.EventTime_Abu_Dhabi_Muscat END AS EventTime_Abu_Dhabi_Muscat,
  CASE WHEN s.EventId IS NULL THEN t.Host_Name ELSE s.Host_Name END AS Host_Name,
  CASE WHEN s.EventId IS NULL THEN t.Host_IP ELSE s.Host_IP END AS Host_IP,
  CASE WHEN s.EventId IS NULL THEN t.Facility ELSE s.Facility END AS Facility,
  CASE WHEN s.EventId IS NULL THEN t.Severity_Level ELSE s.Severity_Level END AS Severity_Level,
  CASE WHEN s.EventId IS NULL THEN t.Program ELSE s.Program END AS Program,
  CASE WHEN s.EventId IS NULL THEN t.Syslog_Message ELSE s.Syslog_Message END AS Syslog_Message,
  CASE WHEN s.EventId IS NULL THEN t.Rule_ID ELSE s.Rule_ID END AS Rule_ID,
  CASE WHEN s.EventId IS NULL THEN t.source_file ELSE s.source_file END AS source_file,
  CASE WHEN s.EventId IS NULL THEN t.delivered_at ELSE s.delivered_at END AS delivered_at
FROM tgt t LEFT JOIN src s ON t.EventId = s.EventId
UNION ALL
SELECT s.* FROM src s WHERE s.EventId IS NULL OR NOT EXISTS (SELECT 1 FROM tgt t WHERE t.EventId = s.EventId)
