-- uses: alert_records
SELECT body, "partition", "offset", sequenceNumber, enqueuedTime, publisher, partitionKey, properties, systemProperties,
  AdditionalData, Action, TimeGenerated, Active, ConfidenceScore, Description, DomainName, ExternalIndicatorId, FileHashType,
  FileHashValue, NetworkSourceIP, SourceSystem, Tags, TenantId, ThreatType, TrafficLightProtocolLevel, Type, Url, Owner, table_name
FROM records WHERE table_name = 'SecurityIncident'
