-- Latest order date over all platforms.
SELECT max(order_date) AS latest_order_date FROM shop_orders
