-- uses: alert_records
r AS (
  SELECT *, nullif(lower(regexp_replace(owner_email, '^\s+|\s+$', '', 'g')), '') AS owner_key FROM records
  WHERE table_name IN ('SecurityIncident', 'SecurityAlert', 'Security_Alert')
)
SELECT owner_key AS owner, table_name, count(*) AS records, count(*) FILTER (WHERE Active) AS active_records,
  CAST(coalesce(sum(AdditionalData.alertsCount), 0) AS BIGINT) AS alerts, max(TimeGenerated) AS last_time
FROM r GROUP BY owner_key, table_name
