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
sd AS (
  SELECT session_id, statement_id, seq, ts,
         CASE WHEN state = 'available' AND (coalesce(output.ename, '') <> '' OR coalesce(output.evalue, '') <> '')
              THEN 'code_error' WHEN state = 'available' THEN 'ok' ELSE 'aborted' END AS outcome,
         coalesce(output.data['text/plain'], '') AS text,
         coalesce(output.ename, '') AS ename, coalesce(output.evalue, '') AS evalue
  FROM statement_polls WHERE state IN ('available', 'error', 'dead', 'cancelling', 'cancelled')),
sk AS (SELECT session_id, statement_id, min(ts) AS submitted FROM statement_polls GROUP BY ALL),
sdm AS (SELECT session_id, statement_id, min(seq) AS dseq FROM sd GROUP BY ALL),
outcomes AS (
  SELECT sk.session_id, sk.statement_id, coalesce(x.outcome, 'pending') AS outcome, sdm.dseq AS decided_seq,
         coalesce(x.text, '') AS text, coalesce(x.ename, '') AS ename, coalesce(x.evalue, '') AS evalue,
         sk.submitted, x.ts AS decided_ts
  FROM sk LEFT JOIN sdm USING (session_id, statement_id)
  LEFT JOIN (SELECT DISTINCT * FROM sd) x
    ON x.session_id = sk.session_id AND x.statement_id = sk.statement_id AND x.seq = sdm.dseq),
ps AS (SELECT session_id, count(*) AS n, count(*) FILTER (WHERE outcome = 'code_error') AS e,
              count(*) FILTER (WHERE outcome = 'aborted') AS a FROM outcomes GROUP BY session_id)
SELECT g.user_name, count(*) AS sessions, sum(n) AS statements, sum(e) AS code_errors, sum(a) AS aborted
FROM ps LEFT JOIN registry g ON g.id = ps.session_id GROUP BY g.user_name
