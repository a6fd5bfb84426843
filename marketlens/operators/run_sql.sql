-- The console's example: orders and revenue per platform.
SELECT platform, count(*)::BIGINT AS orders, round(sum(price), 2) AS revenue
FROM shop_orders GROUP BY platform ORDER BY revenue DESC, platform
