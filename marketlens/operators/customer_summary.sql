-- Customer profiles with at least two orders, by revenue, first 20000.
WITH p AS (
  SELECT customer_key, min(order_date) AS first_date, max(order_date) AS last_date, count(*)::BIGINT AS orders,
         coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue, min(receiver) AS receiver, min(receiver_phone) AS receiver_phone,
         min(province) AS province, min(area) AS area, min(full_address) AS full_address, min(buyer_nick) AS buyer_nick,
         min(coupon_name) AS coupon_name, min(distributor) AS distributor
  FROM shop_orders GROUP BY customer_key HAVING count(*) >= 2
)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_key)::BIGINT AS rank, *, count(*) OVER ()::BIGINT AS total_customers
FROM p QUALIFY rank <= 20000
