WITH dp AS (SELECT DISTINCT * FROM session_polls),
l AS (SELECT cluster, ts, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lag FROM dp)
SELECT cluster, CAST(ts AS DATE) AS day, count(*) AS polls, count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag
FROM l GROUP BY ALL
