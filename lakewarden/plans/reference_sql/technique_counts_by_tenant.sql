-- uses: alert_records
t AS (SELECT TenantId, unnest(list_distinct(list_filter(techniques, lambda x: x IS NOT NULL))) AS technique FROM records),
c AS (SELECT TenantId, technique, count(*) AS records FROM t GROUP BY ALL)
SELECT TenantId, technique, records, records / sum(records) OVER (PARTITION BY TenantId) AS tenant_share FROM c
