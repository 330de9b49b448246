WITH readiness AS (WITH rp AS (SELECT *, CASE WHEN lower(state) = 'idle' THEN 1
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
    ON x.session_id = rd.session_id AND x.seq = rd.dseq)
SELECT session_id, started_at, outcome, decided_seq, decided_ts FROM readiness),
latency AS (WITH rp AS (SELECT *, CASE WHEN lower(state) = 'idle' THEN 1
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
    ON x.session_id = rd.session_id AND x.seq = rd.dseq)
SELECT session_id, cluster, started_at, (epoch_us(decided_ts) - epoch_us(started_at)) / 1e6 AS seconds FROM readiness WHERE outcome = 'ready'),
latest AS (WITH dp AS (SELECT DISTINCT * FROM session_polls)
SELECT session_id, min(cluster) AS cluster,
       arg_max(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), ''), seq) FILTER (WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IS NOT NULL) AS last_state,
       arg_max(ts, seq) AS last_ts, count(DISTINCT poll_id) AS n_polls
FROM dp GROUP BY session_id),
registry AS (WITH pages AS (SELECT DISTINCT page_id, cluster, fetched_at, from_offset, body FROM listing_pages),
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
  FROM entries WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM registry),
outcomes AS (WITH sd AS (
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
    ON x.session_id = sk.session_id AND x.statement_id = sk.statement_id AND x.seq = sdm.dseq)
SELECT session_id, statement_id, outcome, decided_seq, text, ename, evalue FROM outcomes),
levels AS (WITH fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL)
SELECT session_id, coalesce(nullif(regexp_extract(line, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (INFO|WARN|ERROR|DEBUG|TRACE|FATAL) ', 1), ''), 'NONE') AS level, count(*) AS n FROM store GROUP BY ALL),
ran AS (SELECT session_id, count(*) AS statements, count(*) FILTER (outcome IN ('code_error', 'aborted')) AS failed FROM outcomes GROUP BY session_id),
errors AS (SELECT session_id, sum(n) AS n FROM levels WHERE level IN ('ERROR', 'FATAL') GROUP BY session_id)
SELECT CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS day, r.session_id, s.cluster, g.user_name, g.kind, r.outcome, l.seconds AS start_seconds, s.last_state,
       coalesce(ran.statements, 0) AS statements, coalesce(ran.failed, 0) AS failed_statements, CAST(coalesce(errors.n, 0) AS BIGINT) AS error_lines
FROM readiness r JOIN latest s USING (session_id) LEFT JOIN latency l USING (session_id) LEFT JOIN registry g ON g.id = r.session_id
LEFT JOIN ran ON ran.session_id = r.session_id LEFT JOIN errors ON errors.session_id = r.session_id
