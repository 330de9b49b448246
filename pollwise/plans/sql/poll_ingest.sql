SELECT DISTINCT poll_id, cluster, session_id, seq, started_at, ts, nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state, ingested_at
FROM session_polls WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
