-- uses: alert_records, threat_intel_tables
ips AS (SELECT nullif(lower(regexp_replace(NetworkSourceIP, '^\s+|\s+$', '', 'g')), '') AS ip FROM records),
act AS (SELECT DISTINCT lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS v FROM attributes
        WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE)
SELECT ip, count(*) AS records FROM ips WHERE ip IS NOT NULL AND ip NOT IN (SELECT v FROM act WHERE v IS NOT NULL) GROUP BY ip
