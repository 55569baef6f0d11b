-- uses: alert_records
t AS (SELECT TimeGenerated, unnest(list_distinct(list_filter(tactics, lambda x: x IS NOT NULL))) AS tactic FROM records WHERE TimeGenerated IS NOT NULL)
SELECT CAST(TimeGenerated AT TIME ZONE 'UTC' AS DATE) AS day, tactic, count(*) AS records FROM t GROUP BY ALL
