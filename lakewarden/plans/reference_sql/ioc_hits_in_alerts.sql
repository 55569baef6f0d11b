-- uses: alert_records, threat_intel_tables
act AS (
  SELECT CASE WHEN attribute_type IN ('ip-src', 'ip-dst') THEN 'NetworkSourceIP'
              WHEN attribute_type IN ('domain', 'hostname') THEN 'DomainName'
              WHEN attribute_type IN ('md5', 'sha256') THEN 'FileHashValue'
              WHEN attribute_type = 'url' THEN 'Url' END AS field,
    lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')) AS value, attribute_event_id
  FROM attributes WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE
),
kinds AS (SELECT field, value, count(DISTINCT attribute_event_id) AS events FROM act WHERE field IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
fv AS (
  SELECT "partition", sequenceNumber, record_index, table_name, 'NetworkSourceIP' AS field, NetworkSourceIP AS raw FROM records
  UNION ALL SELECT "partition", sequenceNumber, record_index, table_name, 'DomainName', DomainName FROM records
  UNION ALL SELECT "partition", sequenceNumber, record_index, table_name, 'FileHashValue', FileHashValue FROM records
  UNION ALL SELECT "partition", sequenceNumber, record_index, table_name, 'Url', Url FROM records
)
SELECT fv."partition", fv.sequenceNumber, CAST(fv.record_index AS INTEGER) AS record_index, fv.table_name, fv.field,
  k.value, k.events
FROM fv JOIN kinds k ON k.field = fv.field AND k.value = lower(regexp_replace(fv.raw, '^\s+|\s+$', '', 'g'))
