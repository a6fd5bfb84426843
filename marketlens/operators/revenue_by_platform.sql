-- Orders and revenue per platform.
SELECT platform, count(*)::BIGINT AS orders, coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
FROM shop_orders GROUP BY platform
