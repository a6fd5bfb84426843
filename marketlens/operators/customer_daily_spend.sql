-- Orders and spend per customer and order date.
SELECT customer_key, order_date, count(*)::BIGINT AS orders, coalesce(sum(price), 0)::DECIMAL(22,2) AS spend
FROM shop_orders GROUP BY 1, 2
