-- Five provinces with the most orders in 2025, with revenue.
SELECT row_number() OVER (ORDER BY orders DESC, province ASC)::INTEGER AS rank, province, orders, revenue
FROM (
  SELECT province, count(*)::BIGINT AS orders, coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
  FROM shop_orders
  WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND province IS NOT NULL
  GROUP BY province
)
QUALIFY rank <= 5
