WITH life AS (SELECT session_id, min(cluster) AS cluster, epoch_us(min(started_at)) AS lo, epoch_us(max(ts)) AS hi
                FROM session_polls GROUP BY session_id),
hours AS (SELECT cluster, unnest(range(min(lo) - (min(lo) % 3600000000), max(hi) - (max(hi) % 3600000000) + 1, 3600000000)) AS h
          FROM life GROUP BY cluster),
pts AS (SELECT cluster, h AS t, h AS h FROM hours
        UNION SELECT cluster, lo AS t, lo - (lo % 3600000000) AS h FROM life),
live AS (SELECT p.cluster, p.h, p.t, count(l.session_id) AS n FROM pts p
         LEFT JOIN life l ON l.cluster = p.cluster AND l.lo <= p.t AND l.hi >= p.t GROUP BY ALL)
SELECT cluster, to_timestamp(h / 1e6) AS hour, max(n) AS peak FROM live GROUP BY ALL HAVING max(n) > 0
