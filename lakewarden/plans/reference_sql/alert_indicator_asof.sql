-- uses: alert_records, threat_intel_tables
al AS (
  SELECT "partition", sequenceNumber, TimeGenerated, nullif(lower(regexp_replace(NetworkSourceIP, '^\s+|\s+$', '', 'g')), '') AS ip,
    row_number() OVER () AS alert_no
  FROM records WHERE NetworkSourceIP IS NOT NULL AND TimeGenerated IS NOT NULL
),
ver AS (
  SELECT fetch_id, fetched_at, attribute_id, attribute_event_id AS event_id, attribute_to_ids AS to_ids,
    attribute_deleted AS deleted, nullif(lower(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g')), '') AS ip
  FROM attr_rows
),
m AS (
  SELECT al.*, v.attribute_id, v.event_id, v.to_ids, v.deleted, v.fetched_at,
    row_number() OVER (PARTITION BY al.alert_no ORDER BY v.fetched_at DESC, v.fetch_id DESC,
      v.attribute_id IS NULL, TRY_CAST(v.attribute_id AS DECIMAL(38, 0)) NULLS LAST, v.attribute_id) AS rn
  FROM al JOIN ver v ON v.ip = al.ip AND v.fetched_at <= al.TimeGenerated
)
SELECT "partition", sequenceNumber, TimeGenerated, ip, attribute_id, event_id, to_ids, deleted, fetched_at FROM m WHERE rn = 1
