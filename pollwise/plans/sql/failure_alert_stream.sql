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
    ON x.session_id = rd.session_id AND x.seq = rd.dseq)
SELECT session_id, cluster, outcome, decided_seq, decided_ts FROM readiness WHERE outcome IN ('failed', 'timeout')
