-- Monthly cohorts (all platforms, offsets 0..12): retention and cumulative repeat share, censored.
WITH m AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month FROM shop_orders),
c AS (SELECT customer_key, min(month) AS cohort FROM m GROUP BY 1),
a AS (SELECT m.customer_key, c.cohort,
             ((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort))::INTEGER AS k
      FROM m JOIN c USING (customer_key)),
sz AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1),
act AS (SELECT cohort, k, count(*) AS active FROM a GROUP BY 1, 2),
fr AS (SELECT cohort, min(k) FILTER (WHERE k > 0) AS first_repeat FROM a GROUP BY customer_key, cohort),
h AS (SELECT date_trunc('month', max(order_date))::DATE AS horizon FROM shop_orders),
g AS (SELECT sz.cohort, sz.size, k.k FROM sz, range(0, 13) k(k))
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.size::BIGINT AS cohort_size, g.k::INTEGER AS month_offset,
       CASE WHEN g.cohort + to_months(g.k::INTEGER) > h.horizon THEN NULL
            ELSE round_even(coalesce(act.active, 0) * 1e4 / g.size, 0) / 1e4 END::DOUBLE AS retention,
       CASE WHEN g.cohort + to_months(g.k::INTEGER) > h.horizon THEN NULL
            ELSE round_even((SELECT count(*) FROM fr WHERE fr.cohort = g.cohort AND fr.first_repeat <= g.k) * 1e4 / g.size, 0) / 1e4
       END::DOUBLE AS cumulative
FROM g CROSS JOIN h LEFT JOIN act ON act.cohort = g.cohort AND act.k = g.k
