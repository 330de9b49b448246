WITH life AS (SELECT session_id, min(cluster) AS cluster, epoch_us(min(started_at)) AS lo,
                     epoch_us(max(ts)) AS hi FROM session_polls GROUP BY session_id),
probes AS (SELECT session_id, cluster, unnest(generate_series(
                  CASE WHEN lo % 3600000000 = 0 THEN lo ELSE lo - lo % 3600000000 + 3600000000 END,
                  hi - hi % 3600000000, 3600000000)) AS h FROM life),
p AS (SELECT DISTINCT poll_id, session_id, seq, epoch_us(ts) AS t, nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS st FROM session_polls WHERE nullif(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') IS NOT NULL),
s AS (SELECT pr.cluster, pr.h, coalesce(arg_max(p.st, (p.t, p.seq)), 'unknown') AS state
      FROM probes pr LEFT JOIN p ON p.session_id = pr.session_id AND p.t <= pr.h GROUP BY pr.session_id, pr.cluster, pr.h)
SELECT cluster, to_timestamp(h / 1e6) AS hour, state, count(*) AS sessions FROM s GROUP BY ALL
