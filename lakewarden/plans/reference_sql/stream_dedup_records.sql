-- uses: alert_records
firsts AS (SELECT DISTINCT "partition", sequenceNumber, record_index, table_name, Type, TimeGenerated, NetworkSourceIP, ExternalIndicatorId FROM records)
SELECT "partition", sequenceNumber, CAST(record_index AS INTEGER) AS record_index, table_name, Type, TimeGenerated,
  NetworkSourceIP, ExternalIndicatorId FROM firsts
