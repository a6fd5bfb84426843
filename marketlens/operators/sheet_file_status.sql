-- Per landed content sheet: valid rows, and ok or failed when none is valid.
WITH files AS (SELECT DISTINCT source, file_name, uploaded_at FROM sheet_rows WHERE source IN ('xhs', 'zhihu', 'pgy')),
xhs AS (SELECT file_name, uploaded_at, count(*) AS n FROM (
  SELECT r.file_name, r.uploaded_at, r.row_number FROM (SELECT DISTINCT * FROM sheet_rows WHERE source = 'xhs') r
  JOIN (SELECT DISTINCT file_name, uploaded_at, list_transform(cells, lambda x: trim(x)) AS header FROM sheet_rows WHERE source = 'xhs' AND row_number = 1) h
    USING (file_name, uploaded_at)
  WHERE r.row_number >= 2
    AND nullif(trim(r.cells[list_position(h.header, '笔记标题')]), '') IS NOT NULL
    AND try_strptime(regexp_extract(r.cells[list_position(h.header, '首次发布时间')], '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 1) || '-' ||
                     regexp_extract(r.cells[list_position(h.header, '首次发布时间')], '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 2) || '-' ||
                     regexp_extract(r.cells[list_position(h.header, '首次发布时间')], '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 3), '%Y-%m-%d') IS NOT NULL
) GROUP BY 1, 2),
zh AS (SELECT file_name, uploaded_at, count(*) AS n FROM (
  SELECT r.file_name, r.uploaded_at, r.row_number FROM (SELECT DISTINCT * FROM sheet_rows WHERE source = 'zhihu') r
  JOIN (SELECT DISTINCT file_name, uploaded_at, list_transform(cells, lambda x: trim(trim(x), chr(65279))) AS header FROM sheet_rows WHERE source = 'zhihu' AND row_number = 0) h
    USING (file_name, uploaded_at)
  WHERE r.row_number >= 1
    AND nullif(trim(r.cells[list_position(h.header, '标题')]), '') IS NOT NULL
    AND regexp_full_match(trim(r.cells[list_position(h.header, '发布时间')]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(r.cells[list_position(h.header, '发布时间')]), '%Y-%m-%d') IS NOT NULL
) GROUP BY 1, 2),
pg AS (SELECT file_name, uploaded_at, count(*) AS n FROM (SELECT DISTINCT * FROM sheet_rows WHERE source = 'pgy' AND row_number >= 3)
       WHERE trim(cells[11]) NOT IN ('', '-') GROUP BY 1, 2),
v AS (SELECT 'xhs' AS source, * FROM xhs UNION ALL SELECT 'zhihu', * FROM zh UNION ALL SELECT 'pgy', * FROM pg)
SELECT f.source, f.file_name, f.uploaded_at, coalesce(v.n, 0)::BIGINT AS valid_rows,
       CASE WHEN coalesce(v.n, 0) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM files f LEFT JOIN v USING (source, file_name, uploaded_at)
