WITH fl AS (SELECT DISTINCT fetch_id, session_id, fetched_at, from_line, log FROM log_pages),
lines AS (SELECT fetch_id, session_id, fetched_at, from_line + generate_subscripts(log, 1) - 1 AS line_no,
                 unnest(log) AS line FROM fl WHERE log IS NOT NULL AND len(log) > 0),
store AS (SELECT session_id, line_no, arg_max(line, (fetched_at, fetch_id)) AS line FROM lines GROUP BY ALL),
st AS (SELECT session_id, count(DISTINCT fetch_id) AS fetches,
              count(DISTINCT fetch_id) FILTER (WHERE log IS NULL OR len(log) = 0) AS empty_fetches,
              max(total) AS max_total FROM log_pages GROUP BY session_id),
cv AS (SELECT s.session_id, count(*) FILTER (WHERE line_no >= 0 AND line_no < st.max_total) AS covered,
              count(*) FILTER (WHERE line_no >= st.max_total) AS beyond
       FROM store s JOIN st USING (session_id) GROUP BY s.session_id)
SELECT st.session_id, fetches, empty_fetches, max_total, coalesce(covered, 0) AS covered,
       max_total - coalesce(covered, 0) AS missing, coalesce(beyond, 0) AS beyond
FROM st LEFT JOIN cv USING (session_id)
