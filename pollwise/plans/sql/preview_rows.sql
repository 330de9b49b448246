SELECT * FROM session_polls ORDER BY poll_id LIMIT 20
