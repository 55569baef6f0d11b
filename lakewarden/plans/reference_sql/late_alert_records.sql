-- uses: alert_records
SELECT "partition", sequenceNumber, table_name, TimeGenerated, enqueuedTime,
  (epoch_us(enqueuedTime) - epoch_us(TimeGenerated)) / 1e6 AS lag_seconds
FROM records WHERE TimeGenerated IS NOT NULL AND epoch_us(enqueuedTime) - epoch_us(TimeGenerated) > 3600000000
