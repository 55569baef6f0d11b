-- Alert records: one row per element of each parseable body's records array,
-- envelope columns first; TimeGenerated cut to microseconds.
rec_elems AS (
  SELECT * EXCLUDE (arr) FROM (
    SELECT e.*, json_extract(e.body, '$.records[*]') AS arr,
      generate_subscripts(json_extract(e.body, '$.records[*]'), 1) - 1 AS record_index,
      unnest(json_extract(e.body, '$.records[*]')) AS rec
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), body AS raw_body FROM hub_envelopes) e
    WHERE json_type(e.body) = 'OBJECT' AND json_type(e.body, '$.records') = 'ARRAY')
),
rec_fields AS (
  SELECT *, json_extract_string(rec, '$.TimeGenerated') AS tg, json_extract_string(rec, '$.Type') AS rtype FROM rec_elems
),
records AS (
  SELECT body, "partition", "offset", sequenceNumber, enqueuedTime, publisher, partitionKey, properties, systemProperties,
    CASE WHEN json_type(rec, '$.AdditionalData.alertsCount') IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$.AdditionalData.alertsCount')::INTEGER END AS alertsCount,
    CASE WHEN json_type(rec, '$.AdditionalData.tactics') = 'ARRAY' THEN json_extract_string(rec, '$.AdditionalData.tactics[*]') END AS tactics,
    CASE WHEN json_type(rec, '$.AdditionalData.techniques') = 'ARRAY' THEN json_extract_string(rec, '$.AdditionalData.techniques[*]') END AS techniques,
    json_extract_string(rec, '$.Action') AS Action,
    CASE WHEN regexp_full_match(tg, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
      THEN timezone('UTC', strptime(substr(tg, 1, 19), '%Y-%m-%dT%H:%M:%S')
        + to_microseconds(coalesce(TRY_CAST(rpad(regexp_extract(tg, '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0)))
    END AS TimeGenerated,
    CASE WHEN json_type(rec, '$.Active') = 'BOOLEAN' THEN json_extract(rec, '$.Active')::BOOLEAN END AS Active,
    CASE WHEN json_type(rec, '$.ConfidenceScore') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(rec, '$.ConfidenceScore')::DOUBLE END AS ConfidenceScore,
    json_extract_string(rec, '$.DomainName') AS DomainName,
    json_extract_string(rec, '$.ExternalIndicatorId') AS ExternalIndicatorId,
    json_extract_string(rec, '$.FileHashValue') AS FileHashValue,
    json_extract_string(rec, '$.NetworkSourceIP') AS NetworkSourceIP,
    json_extract_string(rec, '$.TenantId') AS TenantId,
    json_extract_string(rec, '$.ThreatType') AS ThreatType,
    rtype AS Type,
    json_extract_string(rec, '$.Url') AS Url,
    json_extract_string(rec, '$.Owner.email') AS owner_email,
    CASE WHEN json_type(rec, '$.AdditionalData') = 'OBJECT' THEN {
      'alertsCount': CASE WHEN json_type(rec, '$.AdditionalData.alertsCount') IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$.AdditionalData.alertsCount')::INTEGER END,
      'bookmarksCount': CASE WHEN json_type(rec, '$.AdditionalData.bookmarksCount') IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$.AdditionalData.bookmarksCount')::INTEGER END,
      'commentsCount': CASE WHEN json_type(rec, '$.AdditionalData.commentsCount') IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$.AdditionalData.commentsCount')::INTEGER END,
      'alertProductNames': CASE WHEN json_type(rec, '$.AdditionalData.alertProductNames') = 'ARRAY' THEN json_extract_string(rec, '$.AdditionalData.alertProductNames[*]') END,
      'tactics': CASE WHEN json_type(rec, '$.AdditionalData.tactics') = 'ARRAY' THEN json_extract_string(rec, '$.AdditionalData.tactics[*]') END,
      'techniques': CASE WHEN json_type(rec, '$.AdditionalData.techniques') = 'ARRAY' THEN json_extract_string(rec, '$.AdditionalData.techniques[*]') END
    } END AS AdditionalData,
    CASE WHEN json_type(rec, '$.Owner') = 'OBJECT' THEN {
      'objectId': json_extract_string(rec, '$.Owner.objectId'), 'email': json_extract_string(rec, '$.Owner.email'),
      'assignedTo': json_extract_string(rec, '$.Owner.assignedTo'), 'userPrincipalName': json_extract_string(rec, '$.Owner.userPrincipalName')
    } END AS Owner,
    json_extract_string(rec, '$.Description') AS Description,
    json_extract_string(rec, '$.FileHashType') AS FileHashType,
    json_extract_string(rec, '$.SourceSystem') AS SourceSystem,
    json_extract_string(rec, '$.Tags') AS Tags,
    json_extract_string(rec, '$.TrafficLightProtocolLevel') AS TrafficLightProtocolLevel,
    record_index,
    CASE WHEN rtype IS NULL OR rtype = '' THEN '_unknown' ELSE replace(rtype, ' ', '_') END AS table_name
  FROM rec_fields
)
