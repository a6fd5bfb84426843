-- Readers-by-lift quadrant of each article against means over articles with a lift.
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
), ever AS (
  SELECT * FROM metrics QUALIFY row_number() OVER (PARTITION BY account_id, external_id ORDER BY metric_date DESC) = 1
), ip AS (
  SELECT p.account_id, p.external_id, p.publish_date, e.read_user_count
  FROM posts p JOIN ever e USING (account_id, external_id)
  WHERE p.publish_date BETWEEN DATE '2025-01-01' AND DATE '2026-03-31'
), w AS (
  SELECT ip.*, count(o.order_date) FILTER (WHERE o.order_date < ip.publish_date) AS pre_orders,
         count(o.order_date) FILTER (WHERE o.order_date >= ip.publish_date) AS post_orders,
         coalesce(sum(o.price * o.quantity) FILTER (WHERE o.order_date < ip.publish_date), 0) AS pre_revenue,
         coalesce(sum(o.price * o.quantity) FILTER (WHERE o.order_date >= ip.publish_date), 0) AS post_revenue
  FROM ip LEFT JOIN shop_orders o ON o.order_date BETWEEN ip.publish_date - 7 AND ip.publish_date + 6
  GROUP BY ALL
), imp AS (
  SELECT account_id, external_id, publish_date, read_user_count, pre_orders::BIGINT AS pre_orders, post_orders::BIGINT AS post_orders,
         pre_revenue::DECIMAL(22,2) AS pre_revenue, post_revenue::DECIMAL(22,2) AS post_revenue,
         CASE WHEN pre_orders > 0 THEN round_even((post_orders - pre_orders) * 1000.0 / pre_orders, 0) / 10 END AS order_lift,
         CASE WHEN pre_revenue > 0 THEN round_even((post_revenue::DOUBLE - pre_revenue::DOUBLE) / pre_revenue::DOUBLE * 1000, 0) / 10 END AS revenue_lift
  FROM w
), mm AS (SELECT avg(read_user_count) AS mr, avg(order_lift) AS ml FROM imp WHERE order_lift IS NOT NULL)
SELECT account_id, external_id,
       CASE WHEN order_lift IS NULL THEN 'no_baseline'
            ELSE CASE WHEN read_user_count >= mr THEN 'high_reads' ELSE 'low_reads' END || '_' ||
                 CASE WHEN order_lift >= ml THEN 'high_lift' ELSE 'low_lift' END END AS quadrant
FROM imp, mm
