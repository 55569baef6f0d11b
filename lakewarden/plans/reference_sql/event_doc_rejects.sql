j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM misp_event_docs),
d AS (
  SELECT *, coalesce(status_code = 200 AND json_type(jb) = 'OBJECT'
    AND json_type(jb, '$.Event') = 'OBJECT' AND json_extract_string(jb, '$.Event.id') IS NOT NULL, false) AS ok
  FROM j
)
SELECT fetch_id, requested_event_id, status_code,
  CASE WHEN status_code <> 200 THEN 'http_error'
       WHEN body IS NULL OR body = '' THEN 'empty_body'
       WHEN jb IS NULL THEN 'malformed_json'
       ELSE 'no_event' END AS reason
FROM d WHERE NOT coalesce(ok, false)
