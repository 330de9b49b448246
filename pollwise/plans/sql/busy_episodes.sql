WITH dp AS (SELECT DISTINCT * FROM session_polls),
b AS (SELECT session_id, seq, ts, coalesce(nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), ''), '') = 'busy' AS busy FROM dp),
g AS (SELECT *, max(CASE WHEN NOT busy THEN seq END) OVER (PARTITION BY session_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM b)
SELECT session_id, min(ts) AS started, max(ts) AS ended, count(*) AS polls FROM g WHERE busy GROUP BY session_id, run
