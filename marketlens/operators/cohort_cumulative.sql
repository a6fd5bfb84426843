-- Cumulative share of each cohort whose first repeat month came by each offset (0..12).
WITH m AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month FROM shop_orders),
c AS (SELECT customer_key, min(month) AS cohort FROM m GROUP BY 1),
fr AS (SELECT c.customer_key, c.cohort,
              min((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort))
                FILTER (WHERE m.month > c.cohort) AS first_repeat
       FROM m JOIN c USING (customer_key) GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1),
h AS (SELECT date_trunc('month', max(order_date))::DATE AS horizon FROM shop_orders),
g AS (SELECT sz.cohort, sz.size, k.k FROM sz, range(0, 13) k(k))
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.k::INTEGER AS month_offset, g.size::BIGINT AS cohort_size,
       CASE WHEN g.cohort + to_months(g.k::INTEGER) > h.horizon THEN NULL
            ELSE round_even((SELECT count(*) FROM fr WHERE fr.cohort = g.cohort AND fr.first_repeat <= g.k) * 1e4 / g.size, 0) / 1e4
       END::DOUBLE AS cumulative
FROM g CROSS JOIN h
