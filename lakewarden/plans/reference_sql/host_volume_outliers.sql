-- uses: syslog_table
hr AS (
  SELECT lower(regexp_replace(Host_Name, '^\s+|\s+$', '', 'g')) AS host,
    to_timestamp(floor(epoch_us(TimeGenerated_UTC) / 3600000000) * 3600) AS hour
  FROM syslog WHERE TimeGenerated_UTC IS NOT NULL
),
c AS (SELECT host, hour, count(*) AS lines FROM hr WHERE host IS NOT NULL AND host <> '' GROUP BY ALL),
span AS (SELECT host, min(hour) AS lo, max(hour) AS hi FROM c GROUP BY host),
grid AS (
  SELECT s.host, g.hour FROM span s,
  LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS hour) g
),
filled AS (SELECT g.host, g.hour, coalesce(c.lines, 0) AS lines FROM grid g LEFT JOIN c USING (host, hour)),
st AS (SELECT host, avg(lines) AS mean, stddev_pop(lines) AS stddev FROM filled GROUP BY host)
SELECT c.host, c.hour, c.lines, st.mean, st.stddev, (c.lines - st.mean) / st.stddev AS z
FROM c JOIN st USING (host) WHERE st.stddev > 0 AND c.lines > st.mean + 3 * st.stddev
