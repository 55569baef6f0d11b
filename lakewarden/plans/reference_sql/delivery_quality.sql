firsts AS (
  SELECT EventId, min((delivered_at, source_file)) AS f FROM syslog_lines WHERE EventId IS NOT NULL GROUP BY EventId
),
keys AS (SELECT DISTINCT EventId, delivered_at, source_file FROM syslog_lines WHERE EventId IS NOT NULL),
per_key AS (
  SELECT k.delivered_at, k.source_file,
    count(*) FILTER (WHERE (k.delivered_at, k.source_file) = f.f) AS inserted_keys,
    count(*) FILTER (WHERE (k.delivered_at, k.source_file) <> f.f) AS updated_keys
  FROM keys k JOIN firsts f USING (EventId) GROUP BY ALL
),
base AS (
  SELECT source_file, delivered_at, count(*) AS rows, count(DISTINCT EventId) AS distinct_keys,
    count(*) FILTER (WHERE EventId IS NULL) AS null_keys,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(TimeGenerated_Abu_Dhabi_Muscat, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND coalesce(try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(TimeGenerated_Abu_Dhabi_Muscat, '%Y-%m-%d %H:%M:%S')) IS NOT NULL, false)) AS bad_times
  FROM syslog_lines GROUP BY ALL
)
SELECT b.source_file, b.delivered_at, b.rows, b.distinct_keys, b.null_keys, b.bad_times,
  coalesce(p.inserted_keys, 0) AS inserted_keys, coalesce(p.updated_keys, 0) AS updated_keys
FROM base b LEFT JOIN per_key p USING (delivered_at, source_file)
