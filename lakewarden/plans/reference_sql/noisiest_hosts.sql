-- uses: syslog_table
h AS (SELECT lower(regexp_replace(Host_Name, '^\s+|\s+$', '', 'g')) AS host FROM syslog),
c AS (SELECT host, count(*) AS lines FROM h WHERE host IS NOT NULL AND host <> '' GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, host) AS INTEGER) AS rank, host, lines
FROM c ORDER BY lines DESC, host LIMIT 10
