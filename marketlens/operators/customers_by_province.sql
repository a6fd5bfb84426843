-- Customers counted once by the minimum non-null province of their profile.
SELECT province, count(*)::BIGINT AS customers
FROM (SELECT customer_key, min(province) AS province FROM shop_orders GROUP BY 1)
WHERE province IS NOT NULL GROUP BY 1
