-- Customers first seen 2025-01-01..2025-06-30 by lifetime order count.
WITH p AS (SELECT customer_key, min(order_date) AS first_date, count(*) AS n FROM shop_orders GROUP BY 1),
nw AS (SELECT CASE WHEN n >= 4 THEN '4+' ELSE n::VARCHAR END AS bucket FROM p
       WHERE first_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
c AS (SELECT b.bucket, count(nw.bucket)::BIGINT AS customers
      FROM (VALUES ('1'), ('2'), ('3'), ('4+')) b(bucket) LEFT JOIN nw USING (bucket) GROUP BY 1)
SELECT bucket, customers,
       CASE WHEN sum(customers) OVER () = 0 THEN 0
            ELSE round_even(customers * 1e4 / sum(customers) OVER (), 0) / 1e4 END::DOUBLE AS share
FROM c
