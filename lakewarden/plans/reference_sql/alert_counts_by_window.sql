-- uses: alert_records
r AS (
  SELECT to_timestamp(floor(epoch_us(TimeGenerated) / 900000000) * 900) AS window_start, table_name, NetworkSourceIP
  FROM records WHERE TimeGenerated IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, table_name, count(*) AS records,
  count(DISTINCT NetworkSourceIP) AS distinct_ips
FROM r GROUP BY window_start, table_name
