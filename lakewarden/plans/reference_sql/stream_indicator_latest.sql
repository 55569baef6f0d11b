-- uses: alert_records
r AS (
  SELECT *, row_number() OVER (PARTITION BY ExternalIndicatorId ORDER BY TimeGenerated DESC NULLS LAST, enqueuedTime DESC,
    "partition" DESC, TRY_CAST(sequenceNumber AS DECIMAL(38, 0)) DESC) AS rn
  FROM records WHERE table_name = 'ThreatIntelligenceIndicator' AND ExternalIndicatorId IS NOT NULL
)
SELECT ExternalIndicatorId, TimeGenerated, Active, ConfidenceScore, ThreatType, NetworkSourceIP, DomainName, FileHashValue, Url
FROM r WHERE rn = 1
