-- Orders and revenue per calendar month of order date.
SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders,
       coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
