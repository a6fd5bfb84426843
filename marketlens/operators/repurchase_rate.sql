-- Customers first seen 2025-01-01..2025-06-30 who order again on a later date within 90 days.
WITH d AS (SELECT DISTINCT customer_key, order_date FROM shop_orders),
r AS (SELECT customer_key, order_date, row_number() OVER (PARTITION BY customer_key ORDER BY order_date) AS k FROM d),
p AS (
  SELECT customer_key, max(CASE WHEN k = 1 THEN order_date END) AS first_date,
         max(CASE WHEN k = 2 THEN order_date END) AS second_date
  FROM r GROUP BY 1
),
n AS (
  SELECT *, second_date IS NOT NULL AND date_diff('day', first_date, second_date) <= 90 AS repeat
  FROM p WHERE first_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
)
SELECT count(*)::BIGINT AS new_customers, count(*) FILTER (WHERE repeat)::BIGINT AS repurchasers,
       CASE WHEN count(*) = 0 THEN 0 ELSE round_even(count(*) FILTER (WHERE repeat) * 1e4 / count(*), 0) / 1e4 END::DOUBLE AS rate,
       (round_even(avg(date_diff('day', first_date, second_date)) FILTER (WHERE repeat) * 10, 0) / 10)::DOUBLE AS avg_days
FROM n
