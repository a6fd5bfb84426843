-- Manifest of landed order files: detected platform, hash, status and line count.
WITH lines AS (
  SELECT DISTINCT ON (file_name, uploaded_at, row_number) * FROM export_lines
), f AS (
  SELECT file_name, uploaded_at, min(file_sha256) AS file_sha256, min(expected_platform) AS expected_platform,
         count(*)::BIGINT AS line_count,
         bool_or(list_contains(map_keys(cells), '买家付款时间')) AS y1, bool_or(list_contains(map_keys(cells), '收货人手机号/提货人手机号')) AS y2,
         bool_or(list_contains(map_keys(cells), '京东价')) AS j1, bool_or(list_contains(map_keys(cells), '客户地址')) AS j2,
         bool_or(list_contains(map_keys(cells), '订单编号')) AS t1, bool_or(list_contains(map_keys(cells), '收货地址')) AS t2
  FROM lines GROUP BY 1, 2
), d AS (
  SELECT *, CASE WHEN y1 AND y2 THEN 'youzan' WHEN j1 AND j2 THEN 'jd' WHEN t1 AND t2 THEN 'tmall' END AS platform FROM f
)
SELECT file_name, uploaded_at, file_sha256, expected_platform, platform,
       CASE WHEN platform IS NULL OR (expected_platform IS NOT NULL AND expected_platform <> platform) THEN 'failed' ELSE 'ok' END AS status,
       line_count
FROM d
