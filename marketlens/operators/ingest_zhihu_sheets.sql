-- Current Zhihu posts: latest sheet row per (content type, title, publish date).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT DISTINCT file_name, content_type, uploaded_at, row_number, cells FROM sheet_rows WHERE source = 'zhihu'),
h AS (SELECT DISTINCT r.file_name, r.uploaded_at, list_transform(r.cells, lambda x: trim(x, ws.w || chr(65279))) AS header
      FROM r, ws WHERE r.row_number = 0),
d AS (SELECT r.*, h.header FROM r JOIN h USING (file_name, uploaded_at) WHERE r.row_number >= 1),
c AS (SELECT d.content_type, d.file_name, d.uploaded_at, d.row_number,
         nullif(trim(d.cells[list_position(d.header, '标题')], ws.w), '') AS c_title,
         nullif(trim(d.cells[list_position(d.header, '发布时间')], ws.w), '') AS c_publish_date,
         nullif(trim(d.cells[list_position(d.header, '链接')], ws.w), '') AS c_url,
         nullif(trim(d.cells[list_position(d.header, '阅读')], ws.w), '') AS c_reads,
         nullif(trim(d.cells[list_position(d.header, '播放')], ws.w), '') AS c_plays,
         nullif(trim(d.cells[list_position(d.header, '点赞')], ws.w), '') AS c_likes,
         nullif(trim(d.cells[list_position(d.header, '喜欢')], ws.w), '') AS c_favorites,
         nullif(trim(d.cells[list_position(d.header, '评论')], ws.w), '') AS c_comments,
         nullif(trim(d.cells[list_position(d.header, '收藏')], ws.w), '') AS c_collects,
         nullif(trim(d.cells[list_position(d.header, '分享')], ws.w), '') AS c_shares
      FROM d, ws),
p AS (
  SELECT content_type, file_name, uploaded_at, row_number, c_title AS title,
         CASE WHEN regexp_full_match(c_publish_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c_publish_date, '%Y-%m-%d')::DATE END AS publish_date,
         c_url AS url,
         CASE WHEN regexp_full_match(c_reads, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_reads::DOUBLE)::BIGINT END AS reads,
         CASE WHEN content_type = 'qa' THEN CASE WHEN regexp_full_match(c_plays, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_plays::DOUBLE)::BIGINT END END AS plays,
         CASE WHEN regexp_full_match(c_likes, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_likes::DOUBLE)::BIGINT END AS likes,
         CASE WHEN regexp_full_match(c_favorites, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_favorites::DOUBLE)::BIGINT END AS favorites,
         CASE WHEN regexp_full_match(c_comments, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_comments::DOUBLE)::BIGINT END AS comments,
         CASE WHEN regexp_full_match(c_collects, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_collects::DOUBLE)::BIGINT END AS collects,
         CASE WHEN regexp_full_match(c_shares, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_shares::DOUBLE)::BIGINT END AS shares
  FROM c
)
SELECT content_type, title, publish_date, url, reads, plays, likes, favorites, comments, collects, shares,
       min(uploaded_at) OVER (PARTITION BY content_type, title, publish_date) AS created_at, uploaded_at AS updated_at
FROM p WHERE title IS NOT NULL AND publish_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content_type, title, publish_date ORDER BY uploaded_at DESC, file_name DESC, row_number DESC) = 1
