-- Traffic, sharing and liking labels of each article against account-wide means (2026 H1).
WITH art AS (
  SELECT account_id, fetched_at, ref_date AS delivery_ref_date, unnest(articles) AS a FROM wechat_payloads
), det AS (
  SELECT account_id, fetched_at, a.msgid AS external_id, coalesce(a.title, 'Untitled') AS title,
         CASE WHEN regexp_full_match(left(a.ref_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(left(a.ref_date, 10) AS DATE) END AS publish_date,
         a.content_url AS url, unnest(a.detail_list) AS d
  FROM art
), flat AS (
  SELECT account_id, fetched_at, external_id, title, publish_date, url,
         CASE WHEN regexp_full_match(left(d.stat_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(left(d.stat_date, 10) AS DATE) END AS metric_date,
         coalesce(d.read_user, 0)::BIGINT AS read_user_count, coalesce(d.share_user, 0)::BIGINT AS share_user_count,
         coalesce(d.like_user, 0)::BIGINT AS like_user, coalesce(d.comment_count, 0)::BIGINT AS comment_count,
         coalesce(d.collection_user, 0)::BIGINT AS collection_user, coalesce(d.zaikan_user, 0)::BIGINT AS zaikan_user,
         coalesce(d.read_subscribe_user, 0)::BIGINT AS read_subscribe_user, coalesce(d.praise_money, 0)::BIGINT AS praise_money,
         d.read_avg_activetime::DOUBLE AS read_avg_time, d.read_delivery_rate::DOUBLE AS read_delivery_rate,
         d.read_finish_rate::DOUBLE AS read_finish_rate, d.read_user_source AS read_user_source
  FROM det WHERE d.stat_date IS NOT NULL
), metrics AS (
  SELECT * EXCLUDE (fetched_at, title, publish_date, url, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, external_id, metric_date ORDER BY fetched_at DESC, read_user_count DESC) AS rn
    FROM flat WHERE external_id IS NOT NULL AND external_id <> '' AND metric_date IS NOT NULL
  ) WHERE rn = 1
), prow AS (
  SELECT account_id, a.msgid AS external_id, fetched_at, delivery_ref_date AS dref, coalesce(a.title, 'Untitled') AS title,
         CASE WHEN regexp_full_match(left(a.ref_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(left(a.ref_date, 10) AS DATE) END AS publish_date,
         a.content_url AS url
  FROM art WHERE a.msgid IS NOT NULL AND a.msgid <> ''
), posts AS (
  SELECT account_id, external_id,
         arg_max(title, (fetched_at, dref)) FILTER (WHERE title IS NOT NULL AND title <> '') AS title,
         arg_max(publish_date, (fetched_at, dref)) FILTER (WHERE publish_date IS NOT NULL) AS publish_date,
         arg_max(url, (fetched_at, dref)) FILTER (WHERE url IS NOT NULL AND url <> '') AS url,
         min(fetched_at) AS first_seen
  FROM prow GROUP BY 1, 2
), snap AS (
  SELECT * FROM metrics WHERE metric_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  QUALIFY row_number() OVER (PARTITION BY account_id, external_id ORDER BY metric_date DESC) = 1
), wp AS (
  SELECT p.account_id, m.name AS account_name, p.external_id, p.title, p.publish_date,
         coalesce(s.read_user_count, 0)::BIGINT AS read_user_count, coalesce(s.share_user_count, 0)::BIGINT AS share_user_count,
         coalesce(s.like_user, 0)::BIGINT AS like_user, coalesce(s.comment_count, 0)::BIGINT AS comment_count,
         coalesce(s.collection_user, 0)::BIGINT AS collection_user,
         round_even(s.read_finish_rate * 1e4, 0) / 1e4 AS finish_rate
  FROM posts p JOIN media_accounts m USING (account_id) LEFT JOIN snap s USING (account_id, external_id)
), ov AS (SELECT CASE WHEN count(*) = 0 THEN 0 ELSE round_even(sum(read_user_count) * 100.0 / count(*), 0) / 100 END AS r FROM snap),
rt AS (
  SELECT account_id, external_id, read_user_count,
         share_user_count / CASE WHEN read_user_count = 0 THEN 1 ELSE read_user_count END AS share_rate,
         like_user / CASE WHEN read_user_count = 0 THEN 1 ELSE read_user_count END AS like_rate
  FROM wp
), mn AS (SELECT avg(share_rate) AS s, avg(like_rate) AS l FROM rt)
SELECT account_id, external_id, read_user_count, share_rate::DOUBLE AS share_rate, like_rate::DOUBLE AS like_rate,
       CASE WHEN read_user_count = 0 THEN 'no_traffic' ELSE concat_ws(',',
         CASE WHEN r > 0 AND read_user_count > 1.5 * r THEN 'high' WHEN r > 0 AND read_user_count < 0.5 * r THEN 'low' ELSE 'steady' END,
         CASE WHEN s > 0 AND share_rate > greatest(1.2 * s, 0.03) THEN 'viral'
              WHEN s > 0 AND share_rate < 0.5 * s AND read_user_count > r THEN 'read_not_shared' END,
         CASE WHEN l > 0 AND like_rate > greatest(1.2 * l, 0.02) THEN 'well_liked' END) END AS labels
FROM rt, ov, mn
