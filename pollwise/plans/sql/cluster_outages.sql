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
rp AS (SELECT *, CASE WHEN lower(state) = 'idle' THEN 1
                         WHEN lower(state) IN ('dead', 'error', 'killed', 'shutting_down') THEN 2
                         WHEN epoch_us(ts) - epoch_us(started_at) > 900000000 THEN 3 END AS code
           FROM session_polls),
rd AS (SELECT session_id, min(cluster) AS cluster, min(started_at) AS started_at,
              min(CASE WHEN code IS NOT NULL THEN seq END) AS dseq FROM rp GROUP BY session_id),
readiness AS (
  SELECT rd.session_id, rd.cluster, rd.started_at,
         CASE x.code WHEN 1 THEN 'ready' WHEN 2 THEN 'failed' WHEN 3 THEN 'timeout' ELSE 'pending' END AS outcome,
         rd.dseq AS decided_seq, x.ts AS decided_ts
  FROM rd LEFT JOIN (SELECT DISTINCT session_id, seq, code, ts FROM rp WHERE code IS NOT NULL) x
    ON x.session_id = rd.session_id AND x.seq = rd.dseq),
runs AS (
  SELECT r.*, nullif(g.user_name, '') AS user_name,
         count(*) FILTER (outcome = 'ready') OVER (PARTITION BY r.cluster ORDER BY started_at, session_id)
           - CASE WHEN outcome = 'ready' THEN 1 ELSE 0 END AS run
  FROM readiness r LEFT JOIN registry g ON g.id = r.session_id WHERE outcome <> 'pending')
SELECT cluster, arg_min(session_id, (started_at, session_id)) FILTER (outcome <> 'ready') AS first_session_id,
       min(started_at) FILTER (outcome <> 'ready') AS began_at, max(started_at) FILTER (outcome <> 'ready') AS last_start_at,
       count(*) FILTER (outcome <> 'ready') AS sessions, count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(DISTINCT user_name) FILTER (outcome <> 'ready') AS users, max(started_at) FILTER (outcome = 'ready') AS recovered_at
FROM runs GROUP BY cluster, run HAVING count(*) FILTER (outcome <> 'ready') >= 2
