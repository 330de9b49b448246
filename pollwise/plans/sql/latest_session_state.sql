WITH dp AS (SELECT DISTINCT * FROM session_polls)
SELECT session_id, min(cluster) AS cluster,
       arg_max(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), ''), seq) FILTER (WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IS NOT NULL) AS last_state,
       arg_max(ts, seq) AS last_ts, count(DISTINCT poll_id) AS n_polls
FROM dp GROUP BY session_id
