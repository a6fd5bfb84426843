-- Every order of customer 17700001000 by date then id, with count and total spend.
SELECT row_number() OVER (ORDER BY order_date, id)::BIGINT AS seq, id, order_id, order_date, platform, sku, quantity, price,
       count(*) OVER ()::BIGINT AS order_count, coalesce(sum(price) OVER (), 0)::DECIMAL(22,2) AS total_spend
FROM shop_orders WHERE customer_key = '17700001000'
