WITH dp AS (SELECT DISTINCT * FROM session_polls),
t AS (SELECT session_id, arg_min(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), ''), seq) AS final_state, arg_min(ts, seq) AS ended_at, min(started_at) AS started_at
      FROM dp WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IN ('dead', 'error', 'killed', 'success') GROUP BY session_id)
SELECT session_id, final_state, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM t
