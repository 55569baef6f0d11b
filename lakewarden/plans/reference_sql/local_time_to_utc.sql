SELECT EventId, source_file,
  CASE WHEN regexp_full_match(TimeGenerated_Abu_Dhabi_Muscat, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    THEN timezone('UTC', coalesce(try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S')) - INTERVAL 4 HOUR)
  END AS TimeGenerated_UTC,
  CASE WHEN regexp_full_match(EventTime_Abu_Dhabi_Muscat, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    THEN timezone('UTC', coalesce(try_strptime(EventTime_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(EventTime_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S')) - INTERVAL 4 HOUR)
  END AS EventTime_UTC
FROM syslog_lines
