SELECT count(*) AS c FROM session_polls
