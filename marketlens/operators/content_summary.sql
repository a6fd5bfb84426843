-- One-row XHS insight over all zero-filled posts.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT DISTINCT file_name, account_id, uploaded_at, row_number, cells FROM sheet_rows WHERE source = 'xhs'),
h AS (SELECT DISTINCT r.file_name, r.uploaded_at, list_transform(r.cells, lambda x: trim(x, ws.w)) AS header
      FROM r, ws WHERE r.row_number = 1),
d AS (SELECT r.*, h.header FROM r JOIN h USING (file_name, uploaded_at) WHERE r.row_number >= 2),
c AS (SELECT d.account_id, d.file_name, d.uploaded_at, d.row_number,
         nullif(trim(d.cells[list_position(d.header, '笔记标题')], ws.w), '') AS c_title,
         nullif(trim(d.cells[list_position(d.header, '首次发布时间')], ws.w), '') AS c_publish_date,
         nullif(trim(d.cells[list_position(d.header, '体裁')], ws.w), '') AS c_genre,
         nullif(trim(d.cells[list_position(d.header, '曝光')], ws.w), '') AS c_impressions,
         nullif(trim(d.cells[list_position(d.header, '观看量')], ws.w), '') AS c_views,
         nullif(trim(d.cells[list_position(d.header, '封面点击率')], ws.w), '') AS c_cover_click_rate,
         nullif(trim(d.cells[list_position(d.header, '点赞')], ws.w), '') AS c_likes,
         nullif(trim(d.cells[list_position(d.header, '评论')], ws.w), '') AS c_comments,
         nullif(trim(d.cells[list_position(d.header, '收藏')], ws.w), '') AS c_collects,
         nullif(trim(d.cells[list_position(d.header, '涨粉')], ws.w), '') AS c_new_followers,
         nullif(trim(d.cells[list_position(d.header, '分享')], ws.w), '') AS c_shares,
         nullif(trim(d.cells[list_position(d.header, '人均观看时长')], ws.w), '') AS c_avg_watch_time,
         nullif(trim(d.cells[list_position(d.header, '弹幕')], ws.w), '') AS c_danmu
      FROM d, ws),
p AS (
  SELECT account_id, file_name, uploaded_at, row_number, c_title AS title,
         CASE WHEN regexp_matches(c_publish_date, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日')
              THEN try_strptime(regexp_extract(c_publish_date, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 1) || '-' ||
                                regexp_extract(c_publish_date, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 2) || '-' ||
                                regexp_extract(c_publish_date, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 3), '%Y-%m-%d')::DATE END AS publish_date,
         c_genre AS genre,
         CASE WHEN regexp_full_match(c_impressions, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_impressions::DOUBLE)::BIGINT END AS impressions,
         CASE WHEN regexp_full_match(c_views, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_views::DOUBLE)::BIGINT END AS views,
         CASE WHEN regexp_full_match(c_cover_click_rate, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN c_cover_click_rate::DOUBLE END AS cover_click_rate,
         CASE WHEN regexp_full_match(c_likes, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_likes::DOUBLE)::BIGINT END AS likes,
         CASE WHEN regexp_full_match(c_comments, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_comments::DOUBLE)::BIGINT END AS comments,
         CASE WHEN regexp_full_match(c_collects, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_collects::DOUBLE)::BIGINT END AS collects,
         CASE WHEN regexp_full_match(c_new_followers, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_new_followers::DOUBLE)::BIGINT END AS new_followers,
         CASE WHEN regexp_full_match(c_shares, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_shares::DOUBLE)::BIGINT END AS shares,
         CASE WHEN regexp_full_match(c_avg_watch_time, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN c_avg_watch_time::DOUBLE END AS avg_watch_time,
         CASE WHEN regexp_full_match(c_danmu, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c_danmu::DOUBLE)::BIGINT END AS danmu
  FROM c
),
posts AS (
  SELECT * EXCLUDE (file_name, row_number, uploaded_at), min(uploaded_at) OVER k AS created_at, uploaded_at AS updated_at
  FROM p WHERE title IS NOT NULL AND publish_date IS NOT NULL
  WINDOW k AS (PARTITION BY account_id, title, publish_date)
  QUALIFY row_number() OVER (PARTITION BY account_id, title, publish_date ORDER BY uploaded_at DESC, file_name DESC, row_number DESC) = 1
),
z AS (
  SELECT account_id, title, publish_date, genre,
         coalesce(impressions, 0) AS impressions, coalesce(views, 0) AS views, coalesce(cover_click_rate, 0.0) AS cover_click_rate,
         coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments, coalesce(collects, 0) AS collects,
         coalesce(new_followers, 0) AS new_followers, coalesce(shares, 0) AS shares, coalesce(avg_watch_time, 0.0) AS avg_watch_time
  FROM posts
),
rated AS (
  SELECT *, likes + comments + collects + shares AS engagement,
         CASE WHEN views = 0 THEN NULL ELSE round_even(collects * 1e4 / views, 0) / 1e4 END AS collect_rate,
         CASE WHEN views = 0 THEN NULL ELSE round_even(likes * 1e4 / views, 0) / 1e4 END AS like_rate,
         CASE WHEN views = 0 THEN NULL ELSE round_even(comments * 1e4 / views, 0) / 1e4 END AS comment_rate,
         CASE WHEN views = 0 THEN NULL ELSE round_even(new_followers * 1e4 / views, 0) / 1e4 END AS follower_rate,
         CASE WHEN views = 0 THEN NULL ELSE round_even((likes + comments + collects + shares) * 1e4 / views, 0) / 1e4 END AS engagement_rate
  FROM z
)
SELECT count(*)::BIGINT AS posts, sum(impressions)::BIGINT AS impressions, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(collects)::BIGINT AS collects, sum(new_followers)::BIGINT AS new_followers, avg(cover_click_rate) AS mean_click_rate,
       avg(collect_rate) FILTER (WHERE views >= 50) AS mean_collect_rate, avg(like_rate) FILTER (WHERE views >= 50) AS mean_like_rate,
       avg(engagement_rate) FILTER (WHERE views >= 50) AS mean_engagement_rate,
       first(title ORDER BY new_followers DESC, title) AS top_follower_title,
       first(title ORDER BY collect_rate DESC, title) FILTER (WHERE views >= 50) AS top_collect_title,
       coalesce(avg(cover_click_rate) >= 0.03, false) AS click_ok,
       coalesce(avg(collect_rate) FILTER (WHERE views >= 50) >= 0.05, false) AS collect_ok
FROM rated
