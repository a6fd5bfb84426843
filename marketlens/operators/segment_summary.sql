-- New vs returning customers for 2025-07-01..2025-12-31: orders, customers, paid.
WITH firsts AS (SELECT customer_key, min(order_date) AS first_date FROM shop_orders GROUP BY 1),
lab AS (
  SELECT o.*, CASE WHEN f.first_date < DATE '2025-07-01' THEN 'old' ELSE 'new' END AS segment
  FROM shop_orders o JOIN firsts f USING (customer_key)
  WHERE o.order_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
)
SELECT s.segment, coalesce(count(l.segment), 0)::BIGINT AS orders,
       count(DISTINCT l.customer_key)::BIGINT AS customers,
       coalesce(sum(l.price), 0)::DECIMAL(22,2) AS paid
FROM (VALUES ('new'), ('old')) s(segment) LEFT JOIN lab l ON l.segment = s.segment
GROUP BY s.segment
