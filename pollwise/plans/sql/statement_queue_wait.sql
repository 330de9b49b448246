WITH m AS (
  SELECT session_id, statement_id, min(ts) AS submitted,
         arg_min(ts, seq) FILTER (WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IS NOT NULL AND nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') <> 'waiting') AS started
  FROM statement_polls GROUP BY ALL)
SELECT session_id, statement_id, submitted, started, (epoch_us(started) - epoch_us(submitted)) / 1e6 AS wait_s FROM m
