-- Customer dimension: first order date, platform of the first ingested row, order rows.
SELECT customer_key, arg_min(platform, id) AS platform, min(order_date) AS first_order_date, count(*)::BIGINT AS orders
FROM shop_orders GROUP BY 1
