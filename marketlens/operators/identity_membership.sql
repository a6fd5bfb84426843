-- Flat membership of customer keys in exact and fuzzy identity clusters.
WITH g AS (SELECT customer_key, platform, max(receiver_phone) AS raw_phone FROM shop_orders GROUP BY 1, 2),
p AS (SELECT *, regexp_replace(raw_phone, '[^0-9*]', '', 'g') AS phone FROM g),
q AS (SELECT *, '1-' || right(phone, 4) AS fp FROM p),
exact AS (SELECT fp, count(DISTINCT phone) AS owners, min(phone) AS owner FROM q
          WHERE platform <> 'jd' AND regexp_full_match(phone, '1[3-9][0-9]{9}') GROUP BY fp)
SELECT customer_key, platform, phone AS cluster_id, 'exact' AS confidence FROM q
WHERE platform <> 'jd' AND regexp_full_match(phone, '1[3-9][0-9]{9}')
UNION ALL
SELECT q.customer_key, q.platform,
       CASE WHEN e.owners = 1 THEN 'jd-attached:' || e.owner ELSE 'jd-only:' || q.fp END, 'fuzzy'
FROM q LEFT JOIN exact e USING (fp)
WHERE q.platform = 'jd' AND regexp_full_match(q.phone, '1[*]{5,7}[0-9]{4}')
