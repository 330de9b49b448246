WITH sd AS (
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
SELECT regexp_replace(regexp_replace(evalue, '('')[^'']*''|(`)[^`]*`', '\1\2?\1\2', 'g'), '[0-9]+', '#', 'g') AS template,
       count(*) AS n, min(evalue) AS example
FROM outcomes WHERE outcome = 'code_error' GROUP BY 1
