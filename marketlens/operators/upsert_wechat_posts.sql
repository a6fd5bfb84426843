-- Article table: each field takes the latest non-empty value over deliveries.
WITH art AS (
  SELECT account_id, fetched_at, ref_date AS dref, unnest(articles) AS a FROM wechat_payloads
), rows AS (
  SELECT account_id, a.msgid AS external_id, fetched_at, dref, coalesce(a.title, 'Untitled') AS title,
         CASE WHEN regexp_full_match(left(a.ref_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(left(a.ref_date, 10) AS DATE) END AS publish_date,
         a.content_url AS url
  FROM art WHERE a.msgid IS NOT NULL AND a.msgid <> ''
)
SELECT account_id, external_id,
       arg_max(title, (fetched_at, dref)) FILTER (WHERE title IS NOT NULL AND title <> '') AS title,
       arg_max(publish_date, (fetched_at, dref)) FILTER (WHERE publish_date IS NOT NULL) AS publish_date,
       arg_max(url, (fetched_at, dref)) FILTER (WHERE url IS NOT NULL AND url <> '') AS url,
       min(fetched_at) AS first_seen
FROM rows GROUP BY 1, 2
