r AS (
  SELECT EventId, source_file, TimeGenerated_Abu_Dhabi_Muscat AS time_text,
    list_filter([
      CASE WHEN EventId IS NULL THEN 'null_key' END,
      CASE WHEN TimeGenerated_Abu_Dhabi_Muscat IS NOT NULL AND NOT coalesce(
        regexp_full_match(TimeGenerated_Abu_Dhabi_Muscat, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        AND coalesce(try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S')) IS NOT NULL, false)
        THEN 'bad_time' END,
      CASE WHEN TimeGenerated_Abu_Dhabi_Muscat IS NULL OR TimeGenerated_Abu_Dhabi_Muscat = '' THEN 'missing_time' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM syslog_lines
)
SELECT * FROM r WHERE len(reasons) > 0
