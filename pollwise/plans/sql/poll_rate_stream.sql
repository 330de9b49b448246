WITH d AS (SELECT DISTINCT poll_id, cluster, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start,
                           nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IN ('dead', 'error', 'killed') AS failed FROM session_polls)
SELECT cluster, window_start, count(*) AS polls, count(*) FILTER (WHERE failed) AS failed_polls
FROM d WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM session_polls) - INTERVAL 2 DAY
GROUP BY cluster, window_start
