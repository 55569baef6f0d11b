-- uses: alert_records
SELECT CAST(TimeGenerated AT TIME ZONE 'UTC' AS DATE) AS day, TenantId, table_name, count(*) AS records,
  count(DISTINCT ("partition", sequenceNumber)) AS envelopes
FROM records WHERE TimeGenerated IS NOT NULL GROUP BY ALL
