-- Orders mentioning 西湖区 (literal, case-insensitive) priced 100-500 on youzan or jd; matches 101..1100.
WITH m AS (
  SELECT * FROM shop_orders
  WHERE (contains(lower(coalesce(order_id, '')), lower('西湖区')) OR contains(lower(coalesce(customer_key, '')), lower('西湖区'))
      OR contains(lower(coalesce(platform, '')), lower('西湖区')) OR contains(lower(coalesce(sku, '')), lower('西湖区'))
      OR contains(lower(coalesce(receiver, '')), lower('西湖区')) OR contains(lower(coalesce(receiver_phone, '')), lower('西湖区'))
      OR contains(lower(coalesce(province, '')), lower('西湖区')) OR contains(lower(coalesce(area, '')), lower('西湖区'))
      OR contains(lower(coalesce(full_address, '')), lower('西湖区')) OR contains(lower(coalesce(buyer_nick, '')), lower('西湖区'))
      OR contains(lower(coalesce(coupon_name, '')), lower('西湖区')) OR contains(lower(coalesce(distributor, '')), lower('西湖区')))
    AND price BETWEEN 100 AND 500 AND platform IN ('youzan', 'jd')
), n AS (
  SELECT *, row_number() OVER (ORDER BY order_date, id)::BIGINT AS seq, count(*) OVER ()::BIGINT AS total_matches FROM m
)
SELECT seq, id, order_id, order_date, customer_key, platform, sku, price, total_matches
FROM n WHERE seq BETWEEN 101 AND 1100
