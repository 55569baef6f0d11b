-- uses: alert_records
SELECT Type, table_name, count(*) AS records FROM records GROUP BY ALL
