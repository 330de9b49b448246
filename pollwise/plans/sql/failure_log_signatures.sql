WITH fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL),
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
found AS (
  SELECT DISTINCT session_id, outcome <> 'ready' AS failed, regexp_replace(line, '[0-9]+', '#', 'g') AS template
  FROM store JOIN readiness USING (session_id) WHERE outcome <> 'pending' AND line IS NOT NULL),
logged AS (SELECT count(DISTINCT session_id) FILTER (failed) AS f, count(DISTINCT session_id) FILTER (NOT failed) AS r FROM found)
SELECT template, count(*) FILTER (failed) AS failed_sessions, count(*) FILTER (NOT failed) AS ready_sessions,
       count(*) FILTER (failed) / (SELECT f FROM logged) AS failed_share,
       count(*) FILTER (NOT failed) / (SELECT nullif(r, 0) FROM logged) AS ready_share,
       min(session_id) FILTER (failed) AS example_session_id
FROM found GROUP BY template HAVING count(*) FILTER (failed) > 0
