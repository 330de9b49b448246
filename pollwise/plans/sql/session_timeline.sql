WITH dp AS (SELECT DISTINCT session_id, seq, ts, nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state FROM session_polls),
known AS (SELECT *, lag(state) OVER (PARTITION BY session_id ORDER BY seq) AS before FROM dp WHERE state IS NOT NULL),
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
sp AS (SELECT session_id, statement_id, seq, min(ts) AS ts, min(code) AS code FROM statement_polls GROUP BY ALL),
fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL)
SELECT session_id, ts AS at, 'state' AS kind, seq AS number, state AS detail FROM known WHERE before IS DISTINCT FROM state
UNION ALL
SELECT session_id, arg_min(ts, seq), 'submitted', statement_id, arg_min(code, seq) FROM sp GROUP BY session_id, statement_id
UNION ALL
SELECT session_id, ts, 'decided', statement_id, outcome FROM outcomes JOIN sp USING (session_id, statement_id) WHERE seq = decided_seq
UNION ALL
SELECT session_id, try_strptime('20' || line[1:17], '%Y/%m/%d %H:%M:%S') AT TIME ZONE 'UTC', 'log_error', line_no, line FROM store
WHERE regexp_matches(line, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (ERROR|FATAL) ')
