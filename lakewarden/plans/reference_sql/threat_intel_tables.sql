-- Usable event responses and the events, orgs, orgcs and attributes tables
-- (latest usable fetch per key).  Text fields keep JSON text; booleans only from JSON booleans.
usable AS (
  SELECT fetch_id, fetched_at, jb AS body FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM misp_event_docs WHERE status_code = 200)
  WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.Event') = 'OBJECT' AND json_extract_string(jb, '$.Event.id') IS NOT NULL
),
attr_elems AS (
  SELECT fetch_id, fetched_at, pos, el FROM (
    SELECT fetch_id, fetched_at,
      generate_subscripts(json_extract(body, '$.Event.Attribute[*]'), 1) AS pos,
      unnest(json_extract(body, '$.Event.Attribute[*]')) AS el
    FROM usable WHERE json_type(body, '$.Event.Attribute') = 'ARRAY')
  WHERE json_type(el) = 'OBJECT'
),
attr_rows AS (
  SELECT fetch_id, fetched_at, pos,
    json_extract_string(el, '$.id') AS attribute_id,
    json_extract_string(el, '$.type') AS attribute_type,
    json_extract_string(el, '$.category') AS attribute_category,
    CASE WHEN json_type(el, '$.to_ids') = 'BOOLEAN' THEN json_extract(el, '$.to_ids')::BOOLEAN END AS attribute_to_ids,
    json_extract_string(el, '$.uuid') AS attribute_uuid,
    json_extract_string(el, '$.event_id') AS attribute_event_id,
    json_extract_string(el, '$.distribution') AS attribute_distribution,
    json_extract_string(el, '$.timestamp') AS attribute_timestamp,
    json_extract_string(el, '$.comment') AS attribute_comment,
    json_extract_string(el, '$.sharing_group_id') AS attribute_sharing_group_id,
    CASE WHEN json_type(el, '$.deleted') = 'BOOLEAN' THEN json_extract(el, '$.deleted')::BOOLEAN END AS attribute_deleted,
    CASE WHEN json_type(el, '$.disable_correlation') = 'BOOLEAN' THEN json_extract(el, '$.disable_correlation')::BOOLEAN END AS attribute_disable_correlation,
    json_extract_string(el, '$.object_id') AS attribute_object_id,
    json_extract_string(el, '$.object_relation') AS attribute_object_relation,
    json_extract_string(el, '$.first_seen') AS attribute_first_seen,
    json_extract_string(el, '$.last_seen') AS attribute_last_seen,
    json_extract_string(el, '$.value') AS attribute_value
  FROM attr_elems
),
attributes AS (
  SELECT * EXCLUDE (fetch_id, fetched_at, pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY attribute_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
    FROM attr_rows WHERE attribute_id IS NOT NULL) WHERE rn = 1
),
event_rows AS (
  SELECT fetch_id, fetched_at,
    json_extract_string(body, '$.Event.id') AS id,
    json_extract_string(body, '$.Event.orgc_id') AS orgc_id,
    json_extract_string(body, '$.Event.org_id') AS org_id,
    CASE WHEN json_type(body, '$.Event.Feed') = 'ARRAY'
      THEN list_transform(json_extract(body, '$.Event.Feed[*]'), lambda x: json_extract_string(x, '$.id')) END AS feed_id,
    json_extract_string(body, '$.Event.date') AS date,
    json_extract_string(body, '$.Event.threat_level_id') AS threat_level_id,
    json_extract_string(body, '$.Event.info') AS info,
    CASE WHEN json_type(body, '$.Event.published') = 'BOOLEAN' THEN json_extract(body, '$.Event.published')::BOOLEAN END AS published,
    json_extract_string(body, '$.Event.uuid') AS uuid,
    json_extract_string(body, '$.Event.attribute_count') AS attribute_count,
    json_extract_string(body, '$.Event.analysis') AS analysis,
    json_extract_string(body, '$.Event.timestamp') AS timestamp,
    json_extract_string(body, '$.Event.distribution') AS distribution,
    CASE WHEN json_type(body, '$.Event.proposal_email_lock') = 'BOOLEAN' THEN json_extract(body, '$.Event.proposal_email_lock')::BOOLEAN END AS proposal_email_lock,
    CASE WHEN json_type(body, '$.Event.locked') = 'BOOLEAN' THEN json_extract(body, '$.Event.locked')::BOOLEAN END AS locked,
    json_extract_string(body, '$.Event.publish_timestamp') AS publish_timestamp,
    json_extract_string(body, '$.Event.sharing_group_id') AS sharing_group_id,
    CASE WHEN json_type(body, '$.Event.disable_correlation') = 'BOOLEAN' THEN json_extract(body, '$.Event.disable_correlation')::BOOLEAN END AS disable_correlation,
    json_extract_string(body, '$.Event.extends_uuid') AS extends_uuid,
    CASE WHEN json_type(body, '$.Event.protected') = 'BOOLEAN' THEN json_extract(body, '$.Event.protected')::BOOLEAN END AS protected,
    json_extract_string(body, '$.Event.event_creator_email') AS event_creator_email
  FROM usable
),
events AS (
  SELECT * EXCLUDE (fetch_id, fetched_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM event_rows)
  WHERE rn = 1
),
org_rows AS (
  SELECT fetch_id, fetched_at, 'Org' AS which,
    json_extract_string(body, '$.Event.Org.id') AS id, json_extract_string(body, '$.Event.Org.name') AS name,
    json_extract_string(body, '$.Event.Org.uuid') AS uuid,
    CASE WHEN json_type(body, '$.Event.Org.local') = 'BOOLEAN' THEN json_extract(body, '$.Event.Org.local')::BOOLEAN END AS local
  FROM usable WHERE json_type(body, '$.Event.Org') = 'OBJECT'
  UNION ALL
  SELECT fetch_id, fetched_at, 'Orgc' AS which,
    json_extract_string(body, '$.Event.Orgc.id'), json_extract_string(body, '$.Event.Orgc.name'),
    json_extract_string(body, '$.Event.Orgc.uuid'),
    CASE WHEN json_type(body, '$.Event.Orgc.local') = 'BOOLEAN' THEN json_extract(body, '$.Event.Orgc.local')::BOOLEAN END
  FROM usable WHERE json_type(body, '$.Event.Orgc') = 'OBJECT'
),
orgs_all AS (
  SELECT * EXCLUDE (fetch_id, fetched_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY which, id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM org_rows WHERE id IS NOT NULL) WHERE rn = 1
),
orgs AS (SELECT id, name, uuid, local FROM orgs_all WHERE which = 'Org'),
orgcs AS (SELECT id, name, uuid, local FROM orgs_all WHERE which = 'Orgc')
