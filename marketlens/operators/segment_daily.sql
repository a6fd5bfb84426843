-- Distinct new and returning customers per day, 2025-07-01..2025-12-31.
WITH firsts AS (SELECT customer_key, min(order_date) AS first_date FROM shop_orders GROUP BY 1)
SELECT CASE WHEN f.first_date < DATE '2025-07-01' THEN 'old' ELSE 'new' END AS segment, o.order_date,
       count(DISTINCT o.customer_key)::BIGINT AS customers
FROM shop_orders o JOIN firsts f USING (customer_key)
WHERE o.order_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
GROUP BY 1, 2
