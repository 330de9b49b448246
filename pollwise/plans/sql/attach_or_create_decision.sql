WITH pages AS (SELECT DISTINCT page_id, cluster, fetched_at, from_offset, body FROM listing_pages),
docs AS (SELECT page_id, cluster, fetched_at, from_offset, CAST(body AS JSON) AS doc
         FROM pages WHERE json_valid(body)),
lists AS (SELECT page_id, cluster, fetched_at, from_offset, doc,
                 CAST(json_extract(doc, '$.sessions') AS JSON[]) AS arr
          FROM docs WHERE json_type(doc) = 'OBJECT' AND json_type(json_extract(doc, '$.sessions')) = 'ARRAY'),
objs AS (SELECT page_id, cluster, fetched_at, from_offset, doc,
                unnest(arr) AS s, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos FROM lists),
entries AS (
  SELECT page_id, pos, cluster, fetched_at, from_offset,
         CASE WHEN json_type(json_extract(doc, '$.from')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(doc, '$.from') AS BIGINT) END AS reply_from,
         CASE WHEN json_type(json_extract(s, '$.id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(s, '$.id') AS BIGINT) END AS id,
         json_extract_string(s, '$.state') AS state,
         json_extract_string(s, '$.kind') AS kind,
         json_extract_string(s, '$.appId') AS app_id,
         json_extract_string(s, '$.appInfo.applicationId') AS application_id,
         json_extract_string(s, '$.owner') AS owner,
         json_extract_string(s, '$.proxyUser') AS proxy_user,
         json_extract_string(s, '$.proxyUserName') AS proxy_user_name
  FROM objs),
registry AS (
  SELECT id,
         arg_max(cluster, (fetched_at, page_id, pos)) AS cluster,
         arg_max(coalesce(state, ''), (fetched_at, page_id, pos)) AS state,
         arg_max(coalesce(kind, ''), (fetched_at, page_id, pos)) AS kind,
         arg_max(coalesce(nullif(app_id, ''), nullif(application_id, ''), ''), (fetched_at, page_id, pos)) AS app_id,
         arg_max(coalesce(nullif(owner, ''), nullif(proxy_user, ''), ''), (fetched_at, page_id, pos)) AS user_name,
         min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
         count(DISTINCT page_id) AS times_seen
  FROM entries WHERE id IS NOT NULL GROUP BY id),
req AS (SELECT request_id, CASE WHEN regexp_full_match(translate(regexp_replace(saved_id, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '[+-]?[0-9](_?[0-9])*') THEN TRY_CAST(replace(translate(regexp_replace(saved_id, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '_', '') AS BIGINT) END AS session_id FROM id_requests),
dec AS (SELECT req.request_id, req.session_id,
  CASE WHEN req.session_id IS NULL OR req.session_id = 0 THEN 'no_saved_id'
       WHEN g.id IS NULL THEN 'not_found'
       WHEN lower(g.state) IN ('dead', 'error', 'killed', 'shutting_down') THEN 'terminal'
       WHEN g.state <> 'idle' THEN 'not_idle' ELSE 'idle' END AS reason
  FROM req LEFT JOIN registry g ON g.id = req.session_id)
SELECT request_id, session_id, CASE WHEN reason = 'idle' THEN 'attach' ELSE 'create' END AS action, reason FROM dec
