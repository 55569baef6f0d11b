-- uses: syslog_table
fw AS (SELECT * FROM syslog WHERE Program = 'fwd'),
tot AS (SELECT count(*) AS n FROM fw),
ips AS (
  SELECT regexp_extract(Syslog_Message, 'SRC=([^ ]*)', 1) AS ip FROM fw WHERE contains(Syslog_Message, 'SRC=')
),
c AS (SELECT ip, count(*) AS approx_lines FROM ips WHERE ip <> '' GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY approx_lines DESC, ip) AS INTEGER) AS rank, ip, approx_lines
FROM c, tot WHERE approx_lines >= 0.005 * tot.n ORDER BY approx_lines DESC, ip LIMIT 20
