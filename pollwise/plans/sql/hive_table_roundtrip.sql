SELECT poll_id, session_id, state FROM session_polls
