-- Five SKUs with the most orders in 2025, with revenue; NULL sku is one group.
SELECT row_number() OVER (ORDER BY orders DESC, sku ASC NULLS LAST)::INTEGER AS rank, sku, orders, revenue
FROM (
  SELECT sku, count(*)::BIGINT AS orders, coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
  FROM shop_orders
  WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY sku
)
QUALIFY rank <= 5
