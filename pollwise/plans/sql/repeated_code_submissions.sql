WITH s AS (SELECT code, session_id, statement_id, min(ts) AS f FROM statement_polls GROUP BY ALL)
SELECT code, count(*) AS statements, count(DISTINCT session_id) AS sessions, min(f) AS first_submitted
FROM s GROUP BY code HAVING count(*) >= 2
