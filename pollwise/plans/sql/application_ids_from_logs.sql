WITH fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL),
a AS (SELECT session_id, line_no, unnest(list_distinct(regexp_extract_all(line, 'application_[0-9]+_[0-9]+'))) AS app_id FROM store)
SELECT session_id, app_id, min(line_no) AS first_line_no, count(*) AS n_lines FROM a GROUP BY ALL
