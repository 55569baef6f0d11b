g AS (
  SELECT "partition", sequenceNumber, count(*) AS deliveries,
    count(DISTINCT (body, "offset", enqueuedTime, publisher, partitionKey,
      CAST(list_sort(map_entries(properties)) AS VARCHAR), CAST(list_sort(map_entries(systemProperties)) AS VARCHAR))) AS kinds
  FROM hub_envelopes GROUP BY ALL
)
SELECT "partition", sequenceNumber, deliveries, kinds = 1 AS identical FROM g WHERE deliveries > 1
