WITH dp AS (SELECT DISTINCT * FROM session_polls),
s AS (SELECT session_id, coalesce(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS state,
             coalesce(epoch_us(lead(ts) OVER (PARTITION BY session_id ORDER BY seq)) - epoch_us(ts), 0) AS d FROM dp)
SELECT session_id, state, sum(d) / 1e6 AS seconds, count(*) AS polls FROM s GROUP BY ALL
