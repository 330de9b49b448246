WITH rp AS (SELECT *, CASE WHEN lower(state) = 'idle' THEN 1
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
fs AS (SELECT session_id, arg_min(statement_id, statement_id) AS sid, arg_min(outcome, statement_id) AS so FROM outcomes GROUP BY 1),
j AS (SELECT r.session_id, r.outcome AS readiness,
             CASE WHEN r.outcome = 'ready' THEN fs.sid END AS statement_id,
             CASE WHEN r.outcome = 'ready' THEN fs.so END AS statement_outcome
      FROM readiness r LEFT JOIN fs USING (session_id))
SELECT *, CASE readiness WHEN 'failed' THEN 'session_failed' WHEN 'timeout' THEN 'session_timeout'
                         WHEN 'pending' THEN 'session_pending' ELSE
          CASE WHEN statement_outcome IS NULL THEN 'no_statement' WHEN statement_outcome = 'ok' THEN 'ok'
               WHEN statement_outcome = 'code_error' THEN 'statement_error'
               WHEN statement_outcome = 'aborted' THEN 'statement_aborted' ELSE 'statement_pending' END END AS status
FROM j
