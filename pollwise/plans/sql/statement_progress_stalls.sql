WITH p AS (
  SELECT DISTINCT poll_id, session_id, statement_id, seq, ts, progress,
         lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state
  FROM progress_polls WHERE regexp_replace(state, '^\s+|\s+$', '', 'g') <> '' AND progress IS NOT NULL),
marked AS (
  SELECT *, lead(state) OVER w AS next_state,
         CASE WHEN lag(state) OVER w = 'running' AND progress <= lag(progress) OVER w THEN 0 ELSE 1 END AS opens
  FROM p WINDOW w AS (PARTITION BY session_id, statement_id ORDER BY seq)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY session_id, statement_id ORDER BY seq) AS run FROM marked)
SELECT session_id, statement_id, min(ts) AS stalled_at, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
       count(*) AS polls, last(progress ORDER BY seq) AS progress, last(next_state ORDER BY seq) AS next_state
FROM runs WHERE state = 'running' GROUP BY session_id, statement_id, run HAVING epoch_us(max(ts)) - epoch_us(min(ts)) > 900000000
