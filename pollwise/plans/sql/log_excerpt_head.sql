WITH fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL),
head AS (SELECT session_id, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY line_no) AS rn FROM store) WHERE rn <= 2000)
SELECT * FROM head
