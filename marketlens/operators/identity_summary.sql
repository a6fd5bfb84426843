-- Per identity tier: clusters, orders, revenue; multi-platform exact clusters.
WITH g AS (
  SELECT customer_key, platform, max(receiver_phone) AS raw_phone, count(*) AS orders, coalesce(sum(price), 0) AS revenue
  FROM shop_orders GROUP BY 1, 2
), p AS (SELECT *, regexp_replace(raw_phone, '[^0-9*]', '', 'g') AS phone FROM g),
ex AS (SELECT phone, count(DISTINCT platform) AS plats, sum(orders) AS orders, sum(revenue) AS revenue FROM p
       WHERE platform <> 'jd' AND regexp_full_match(phone, '1[3-9][0-9]{9}') GROUP BY phone),
fz AS (SELECT right(phone, 4) AS fp, sum(orders) AS orders, sum(revenue) AS revenue FROM p
       WHERE platform = 'jd' AND regexp_full_match(phone, '1[*]{5,7}[0-9]{4}') GROUP BY 1)
SELECT 'exact' AS confidence, count(*)::BIGINT AS clusters, coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue, count(*) FILTER (WHERE plats > 1)::BIGINT AS multi_platform_clusters FROM ex
UNION ALL
SELECT 'fuzzy', count(*)::BIGINT, coalesce(sum(orders), 0)::BIGINT, coalesce(sum(revenue), 0)::DECIMAL(22,2), NULL::BIGINT FROM fz
