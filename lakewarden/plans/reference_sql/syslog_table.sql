-- The syslog table after all deliveries: first delivery whole, later ones one row
-- per key (latest delivery wins), NULL keys never matching; Muscat times to UTC.
first_delivery AS (
  SELECT delivered_at, source_file FROM syslog_lines ORDER BY delivered_at, source_file LIMIT 1
),
d1 AS (
  SELECT l.* FROM syslog_lines l
  WHERE (l.delivered_at, l.source_file) IN (SELECT (delivered_at, source_file) FROM first_delivery)
),
later AS (
  SELECT l.* FROM syslog_lines l
  WHERE (l.delivered_at, l.source_file) NOT IN (SELECT (delivered_at, source_file) FROM first_delivery)
),
per_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY EventId, delivered_at, source_file
      ORDER BY TimeGenerated_Abu_Dhabi_Muscat NULLS FIRST, EventTime_Abu_Dhabi_Muscat NULLS FIRST,
               Host_Name NULLS FIRST, Host_IP NULLS FIRST, Facility NULLS FIRST, Severity_Level NULLS FIRST,
               Program NULLS FIRST, Syslog_Message NULLS FIRST, Rule_ID NULLS FIRST) AS rn
    FROM later) WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, source_file DESC) AS rn
    FROM per_delivery WHERE EventId IS NOT NULL) WHERE rn = 1
),
merged_raw AS (
  SELECT d.EventId,
    CASE WHEN l.EventId IS NULL THEN d.TimeGenerated_Abu_Dhabi_Muscat ELSE l.TimeGenerated_Abu_Dhabi_Muscat END AS TimeGenerated_Abu_Dhabi_Muscat,
    CASE WHEN l.EventId IS NULL THEN d.EventTime_Abu_Dhabi_Muscat ELSE l.EventTime_Abu_Dhabi_Muscat END AS EventTime_Abu_Dhabi_Muscat,
    CASE WHEN l.EventId IS NULL THEN d.Host_Name ELSE l.Host_Name END AS Host_Name,
    CASE WHEN l.EventId IS NULL THEN d.Host_IP ELSE l.Host_IP END AS Host_IP,
    CASE WHEN l.EventId IS NULL THEN d.Facility ELSE l.Facility END AS Facility,
    CASE WHEN l.EventId IS NULL THEN d.Severity_Level ELSE l.Severity_Level END AS Severity_Level,
    CASE WHEN l.EventId IS NULL THEN d.Program ELSE l.Program END AS Program,
    CASE WHEN l.EventId IS NULL THEN d.Syslog_Message ELSE l.Syslog_Message END AS Syslog_Message,
    CASE WHEN l.EventId IS NULL THEN d.Rule_ID ELSE l.Rule_ID END AS Rule_ID,
    CASE WHEN l.EventId IS NULL THEN d.source_file ELSE l.source_file END AS source_file,
    CASE WHEN l.EventId IS NULL THEN d.delivered_at ELSE l.delivered_at END AS delivered_at
  FROM d1 d LEFT JOIN latest l ON d.EventId = l.EventId
  UNION ALL
  SELECT l.* FROM latest l WHERE NOT EXISTS (SELECT 1 FROM d1 d WHERE d.EventId = l.EventId)
  UNION ALL
  SELECT * FROM per_delivery WHERE EventId IS NULL
),
syslog AS (
  SELECT EventId,
    CASE WHEN regexp_full_match(TimeGenerated_Abu_Dhabi_Muscat, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN timezone('UTC', coalesce(try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S')) - INTERVAL 4 HOUR)
    END AS TimeGenerated_UTC,
    CASE WHEN regexp_full_match(EventTime_Abu_Dhabi_Muscat, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN timezone('UTC', coalesce(try_strptime(EventTime_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(EventTime_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S')) - INTERVAL 4 HOUR)
    END AS EventTime_UTC,
    Host_Name, Host_IP, Facility, Severity_Level, Program, Syslog_Message, Rule_ID, source_file, delivered_at
  FROM merged_raw
)
