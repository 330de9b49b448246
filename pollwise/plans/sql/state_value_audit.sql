WITH a AS (SELECT 'session_polls' AS table_name, state, count(*) AS n FROM (SELECT DISTINCT poll_id, state FROM session_polls) GROUP BY ALL),
b AS (SELECT 'statement_polls' AS table_name, state, count(*) AS n FROM (SELECT DISTINCT poll_id, state FROM statement_polls) GROUP BY ALL)
SELECT table_name, state, n, coalesce(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IN ('not_started', 'starting', 'recovering', 'idle', 'running', 'busy', 'shutting_down', 'error', 'dead', 'killed', 'success'), false) AS known,
       coalesce(state = lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), false) AS exact FROM a
UNION ALL
SELECT table_name, state, n, coalesce(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IN ('waiting', 'running', 'available', 'error', 'cancelling', 'cancelled', 'dead'), false) AS known,
       coalesce(state = lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), false) AS exact FROM b
