-- Day, week-to-date and month-to-date figures vs the prior periods, anchored on the latest order date.
WITH a AS (SELECT max(order_date) AS a FROM shop_orders),
b AS (SELECT a, a - ((dayofweek(a) + 6) % 7)::INTEGER AS monday, date_trunc('month', a)::DATE AS first FROM a),
w AS (
  SELECT 'day' AS period, 'current' AS side, a AS lo, a AS hi FROM b
  UNION ALL SELECT 'day', 'prior', a - 1, a - 1 FROM b
  UNION ALL SELECT 'week', 'current', monday, a FROM b
  UNION ALL SELECT 'week', 'prior', monday - 7, monday - 7 + (a - monday)::INTEGER FROM b
  UNION ALL SELECT 'month', 'current', first, a FROM b
  UNION ALL SELECT 'month', 'prior', CAST(first - INTERVAL 1 MONTH AS DATE),
         least(CAST(first - INTERVAL 1 MONTH AS DATE) + CAST(day(a) - 1 AS INTEGER), CAST(first - INTERVAL 1 DAY AS DATE)) FROM b
),
agg AS (
  SELECT w.period, w.side, count(o.order_date)::DOUBLE AS orders, coalesce(sum(o.price), 0)::DOUBLE AS revenue,
         coalesce(sum(o.price::DOUBLE) / nullif(count(o.price), 0), 0)::DOUBLE AS aov,
         count(DISTINCT o.customer_key)::DOUBLE AS unique_customers
  FROM w LEFT JOIN shop_orders o ON o.order_date BETWEEN w.lo AND w.hi
  GROUP BY 1, 2
),
l AS (
  SELECT period, side, metric, value FROM agg
  UNPIVOT (value FOR metric IN (orders, revenue, aov, unique_customers))
)
SELECT period, metric, max(value) FILTER (WHERE side = 'current') AS current_value,
       max(value) FILTER (WHERE side = 'prior') AS prior_value,
       CASE WHEN max(value) FILTER (WHERE side = 'prior') = 0 THEN NULL
            ELSE (max(value) FILTER (WHERE side = 'current') - max(value) FILTER (WHERE side = 'prior'))
                 / max(value) FILTER (WHERE side = 'prior') * 100 END AS change_pct
FROM l GROUP BY 1, 2
