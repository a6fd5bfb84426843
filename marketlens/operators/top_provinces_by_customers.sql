-- Five provinces with the most distinct customers in 2025.
SELECT row_number() OVER (ORDER BY customers DESC, province ASC)::INTEGER AS rank, province, customers
FROM (
  SELECT province, count(DISTINCT customer_key)::BIGINT AS customers
  FROM shop_orders
  WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND province IS NOT NULL
  GROUP BY province
)
QUALIFY rank <= 5
