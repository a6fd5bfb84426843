-- Per (customer_key, platform): raw and cleaned phone, kind, fingerprint and totals.
WITH g AS (
  SELECT customer_key, platform, max(receiver_phone) AS raw_phone, count(*)::BIGINT AS orders,
         coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue, min(order_date) AS first_date, max(order_date) AS last_date
  FROM shop_orders GROUP BY 1, 2
), p AS (SELECT *, regexp_replace(raw_phone, '[^0-9*]', '', 'g') AS phone FROM g),
k AS (SELECT *, CASE WHEN regexp_full_match(phone, '1[3-9][0-9]{9}') THEN 'full'
                     WHEN regexp_full_match(phone, '1[*]{5,7}[0-9]{4}') THEN 'masked' ELSE 'none' END AS kind FROM p)
SELECT customer_key, platform, raw_phone, phone, kind,
       CASE WHEN kind <> 'none' THEN '1-' || right(phone, 4) END AS fingerprint,
       orders, revenue, first_date, last_date
FROM k
