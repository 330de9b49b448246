SELECT state, count(*) AS n FROM session_polls WHERE cluster = 'edge-a' GROUP BY state
