WITH registry AS (WITH pages AS (SELECT DISTINCT page_id, cluster, fetched_at, from_offset, body FROM listing_pages),
docs AS (SELECT page_id, cluster, fetched_at, from_offset, CAST(body AS JSON) AS doc
         FROM pages WHERE json_valid(body)),
lists AS (SELECT page_id, cluster, fetched_at, from_offset, doc,
                 CAST(json_extract(doc, '$.sessions') AS JSON[]) AS arr
          FROM docs WHERE json_type(doc) = 'OBJECT' AND json_type(json_extract(doc, '$.sessions')) = 'ARRAY'),
objs AS (SELECT page_id, cluster, fetched_at, from_offset, doc,
                unnest(arr) AS s, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos FROM lists),
entries AS (
  SELECT page_id, pos, cluster, fetched_at, from_offset,
         CASE WHEN json_type(json_extract(doc, '$.from')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(doc, '$.from') AS BIGINT) END AS reply_from,
         CASE WHEN json_type(json_extract(s, '$.id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(s, '$.id') AS BIGINT) END AS id,
         json_extract_string(s, '$.state') AS state,
         json_extract_string(s, '$.kind') AS kind,
         json_extract_string(s, '$.appId') AS app_id,
         json_extract_string(s, '$.appInfo.applicationId') AS application_id,
         json_extract_string(s, '$.owner') AS owner,
         json_extract_string(s, '$.proxyUser') AS proxy_user,
         json_extract_string(s, '$.proxyUserName') AS proxy_user_name
  FROM objs),
registry AS (
  SELECT id,
         arg_max(cluster, (fetched_at, page_id, pos)) AS cluster,
         arg_max(coalesce(state, ''), (fetched_at, page_id, pos)) AS state,
         arg_max(coalesce(kind, ''), (fetched_at, page_id, pos)) AS kind,
         arg_max(coalesce(nullif(app_id, ''), nullif(application_id, ''), ''), (fetched_at, page_id, pos)) AS app_id,
         arg_max(coalesce(nullif(owner, ''), nullif(proxy_user, ''), ''), (fetched_at, page_id, pos)) AS user_name,
         min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
         count(DISTINCT page_id) AS times_seen
  FROM entries WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM registry),
dp AS (SELECT DISTINCT * FROM session_polls),
s AS (SELECT session_id, coalesce(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state, epoch_us(ts) AS a,
             epoch_us(lead(ts) OVER (PARTITION BY session_id ORDER BY seq)) AS b FROM dp),
held AS (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS n
         FROM s WHERE b > a AND state NOT IN ('dead', 'error', 'killed', 'success')),
cut AS (SELECT session_id, state, n, least(b, (n + 1) * 86400000000) - greatest(a, n * 86400000000) AS us FROM held)
SELECT DATE '1970-01-01' + CAST(n AS INTEGER) AS day, user_name, count(DISTINCT session_id) AS sessions, sum(us) / 1e6 AS held_seconds,
       coalesce(sum(us) FILTER (cut.state = 'idle'), 0) / 1e6 AS idle_seconds, sum(us) / 1e6 * 4 / 3600 AS core_hours
FROM cut LEFT JOIN registry ON id = session_id GROUP BY n, user_name
