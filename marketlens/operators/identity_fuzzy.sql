-- Masked JD keys by fingerprint, attached to an exact cluster only when exactly one shares it.
WITH g AS (
  SELECT customer_key, platform, max(receiver_phone) AS raw_phone, count(*) AS orders, coalesce(sum(price), 0) AS revenue,
         min(order_date) AS first_date, max(order_date) AS last_date
  FROM shop_orders GROUP BY 1, 2
), p AS (SELECT *, regexp_replace(raw_phone, '[^0-9*]', '', 'g') AS phone, '1-' || right(regexp_replace(raw_phone, '[^0-9*]', '', 'g'), 4) AS fp FROM g),
exact AS (SELECT fp, count(DISTINCT phone) AS owners, min(phone) AS owner FROM p
          WHERE platform <> 'jd' AND regexp_full_match(phone, '1[3-9][0-9]{9}') GROUP BY fp),
jd AS (SELECT fp, array_to_string(list_sort(list_distinct(list(customer_key))), ' | ') AS keys, sum(orders)::BIGINT AS orders,
              sum(revenue)::DECIMAL(22,2) AS revenue, min(first_date) AS first_date, max(last_date) AS last_date
       FROM p WHERE platform = 'jd' AND regexp_full_match(phone, '1[*]{5,7}[0-9]{4}') GROUP BY fp)
SELECT CASE WHEN e.owners = 1 THEN 'jd-attached:' || e.owner ELSE 'jd-only:' || jd.fp END AS cluster_id,
       jd.fp AS fingerprint, CASE WHEN e.owners = 1 THEN e.owner END AS attached_to,
       jd.keys, jd.orders, jd.revenue, jd.first_date, jd.last_date
FROM jd LEFT JOIN exact e USING (fp)
