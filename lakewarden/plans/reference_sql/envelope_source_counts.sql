j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM hub_envelopes),
e AS (
  SELECT properties['DataSource'] AS data_source, body,
    coalesce(CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.records') = 'ARRAY'
      THEN json_array_length(jb, '$.records') END, 0) AS n
  FROM j
)
SELECT data_source, count(*) AS messages, CAST(sum(n) AS BIGINT) AS records, count(*) FILTER (WHERE n = 0) AS rejected,
  CAST(sum(octet_length(encode(body))) AS BIGINT) AS bytes
FROM e GROUP BY data_source
