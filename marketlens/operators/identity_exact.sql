-- Exact clusters: non-JD customer keys sharing one full phone.
WITH g AS (
  SELECT customer_key, platform, max(receiver_phone) AS raw_phone, count(*) AS orders, coalesce(sum(price), 0) AS revenue,
         min(order_date) AS first_date, max(order_date) AS last_date
  FROM shop_orders GROUP BY 1, 2
), p AS (SELECT *, regexp_replace(raw_phone, '[^0-9*]', '', 'g') AS phone FROM g)
SELECT phone AS cluster_id, array_to_string(list_sort(list_distinct(list(platform))), ',') AS platforms,
       array_to_string(list_sort(list_distinct(list(customer_key))), ' | ') AS keys,
       sum(orders)::BIGINT AS orders, sum(revenue)::DECIMAL(22,2) AS revenue, min(first_date) AS first_date, max(last_date) AS last_date
FROM p WHERE platform <> 'jd' AND regexp_full_match(phone, '1[3-9][0-9]{9}')
GROUP BY phone
