-- The first 10000 labelled orders of 2025-07-01..2025-12-31, then at most 5000 per segment.
WITH firsts AS (SELECT customer_key, min(order_date) AS first_date FROM shop_orders GROUP BY 1),
top AS (
  SELECT o.id, CASE WHEN f.first_date < DATE '2025-07-01' THEN 'old' ELSE 'new' END AS segment,
         o.order_id, o.order_date, o.customer_key, o.platform, o.price
  FROM shop_orders o JOIN firsts f USING (customer_key)
  WHERE o.order_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
  ORDER BY o.order_date, o.id LIMIT 10000
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY order_date, id) AS n FROM top
)
SELECT id, segment, order_id, order_date, customer_key, platform, price,
       (max(n) OVER (PARTITION BY segment) = 5000) AS capped
FROM kept WHERE n <= 5000
