WITH fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL),
l AS (SELECT session_id, line_no, line, coalesce(nullif(regexp_extract(line, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (INFO|WARN|ERROR|DEBUG|TRACE|FATAL) ', 1), ''), 'NONE') AS level FROM store)
SELECT * FROM l WHERE level IN ('ERROR', 'FATAL') OR contains(line, 'Exception') OR contains(line, 'Error:')
