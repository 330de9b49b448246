WITH dp AS (SELECT DISTINCT * FROM session_polls),
k AS (SELECT session_id, cluster, seq, nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS st FROM dp WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IS NOT NULL),
t AS (SELECT cluster, lag(st) OVER (PARTITION BY session_id ORDER BY seq) AS from_state, st AS to_state FROM k)
SELECT cluster, from_state, to_state, count(*) AS n FROM t WHERE from_state IS NOT NULL AND from_state <> to_state GROUP BY ALL
