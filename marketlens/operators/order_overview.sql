-- Headline sales figures for 2025 (inclusive), all platforms.
SELECT count(*)::BIGINT AS orders,
       coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue,
       coalesce(sum(price::DOUBLE) / nullif(count(price), 0), 0)::DOUBLE AS aov,
       count(DISTINCT customer_key)::BIGINT AS unique_customers
FROM shop_orders
WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
