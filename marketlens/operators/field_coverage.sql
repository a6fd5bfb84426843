-- Filled share of each optional order column.
WITH t AS (SELECT count(*) AS n,
  count(sku) AS sku, count(quantity) AS quantity, count(price) AS price, count(receiver) AS receiver,
  count(receiver_phone) AS receiver_phone, count(province) AS province, count(area) AS area,
  count(full_address) AS full_address, count(buyer_nick) AS buyer_nick, count(coupon_name) AS coupon_name,
  count(distributor) AS distributor FROM shop_orders)
SELECT column_name, n::BIGINT AS total_rows, non_null::BIGINT AS non_null,
       CASE WHEN n = 0 THEN NULL ELSE round_even(non_null * 1e4 / n, 0) / 1e4 END::DOUBLE AS share
FROM t, LATERAL (VALUES ('sku', t.sku), ('quantity', t.quantity), ('price', t.price), ('receiver', t.receiver),
  ('receiver_phone', t.receiver_phone), ('province', t.province), ('area', t.area),
  ('full_address', t.full_address), ('buyer_nick', t.buyer_nick), ('coupon_name', t.coupon_name),
  ('distributor', t.distributor)) AS v(column_name, non_null)
