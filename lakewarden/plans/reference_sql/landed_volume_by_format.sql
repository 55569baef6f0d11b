n AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files),
s AS (
  SELECT *, lower(CASE WHEN contains(name, '.') THEN regexp_extract(name, '\.([^.]*)$', 1) END) AS last FROM n
),
c AS (
  SELECT *, CASE WHEN last IN ('gz', 'bz2', 'xz', 'zst', 'lz4', 'snappy', 'deflate') THEN last END AS compression,
    CASE WHEN last IN ('gz', 'bz2', 'xz', 'zst', 'lz4', 'snappy', 'deflate') THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS base
  FROM s
),
f AS (
  SELECT *, CASE
    WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'skipped'
    WHEN NOT contains(base, '.') THEN 'unsupported'
    ELSE CASE lower(regexp_extract(base, '\.([^.]*)$', 1))
      WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json' WHEN 'jsonl' THEN 'json' WHEN 'txt' THEN 'text'
      WHEN 'parquet' THEN 'parquet' WHEN 'orc' THEN 'orc' WHEN 'avro' THEN 'avro' WHEN 'xml' THEN 'xml'
      WHEN 'delta' THEN 'delta' WHEN 'xlsx' THEN 'excel' ELSE 'unsupported' END END AS format
  FROM c
)
SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, format, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM f GROUP BY ALL
