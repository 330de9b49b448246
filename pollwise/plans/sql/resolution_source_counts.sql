WITH pages AS (SELECT DISTINCT page_id, cluster, fetched_at, from_offset, body FROM listing_pages),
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
latest AS (SELECT coalesce(nullif(owner, ''), nullif(proxy_user, ''), nullif(proxy_user_name, '')) AS user_name, max(id) AS session_id FROM entries
           WHERE coalesce(nullif(owner, ''), nullif(proxy_user, ''), nullif(proxy_user_name, '')) IS NOT NULL AND id IS NOT NULL GROUP BY 1),
resolved AS (
  SELECT r.request_id, r.user_name,
         coalesce(r.explicit_id, r.forced_id, CASE WHEN regexp_full_match(translate(regexp_replace(r.saved_id, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '[+-]?[0-9](_?[0-9])*') THEN TRY_CAST(replace(translate(regexp_replace(r.saved_id, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '_', '') AS BIGINT) END, CASE WHEN regexp_full_match(translate(regexp_replace(r.saved_id_alt, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '[+-]?[0-9](_?[0-9])*') THEN TRY_CAST(replace(translate(regexp_replace(r.saved_id_alt, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '_', '') AS BIGINT) END, l.session_id) AS session_id,
         CASE WHEN r.explicit_id IS NOT NULL THEN 'explicit' WHEN r.forced_id IS NOT NULL THEN 'forced'
              WHEN coalesce(CASE WHEN regexp_full_match(translate(regexp_replace(r.saved_id, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '[+-]?[0-9](_?[0-9])*') THEN TRY_CAST(replace(translate(regexp_replace(r.saved_id, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '_', '') AS BIGINT) END, CASE WHEN regexp_full_match(translate(regexp_replace(r.saved_id_alt, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '[+-]?[0-9](_?[0-9])*') THEN TRY_CAST(replace(translate(regexp_replace(r.saved_id_alt, '^\s+|\s+$', '', 'g'), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९', '012345678901234567890123456789'), '_', '') AS BIGINT) END) IS NOT NULL THEN 'saved'
              WHEN l.session_id IS NOT NULL THEN 'latest' ELSE 'unresolved' END AS source
  FROM id_requests r LEFT JOIN latest l ON r.user_name = l.user_name)
SELECT source, count(*) AS requests, count(DISTINCT user_name) AS users FROM resolved GROUP BY source
