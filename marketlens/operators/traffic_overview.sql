-- Totals over lifetime traffic of articles published 2025-07-01..2026-06-30.
WITH t AS (
  SELECT count(*)::BIGINT AS articles, coalesce(sum(read_user_count), 0)::BIGINT AS readers,
         coalesce(sum(read_count), 0)::BIGINT AS reads, coalesce(sum(like_user), 0)::BIGINT AS likes,
         coalesce(sum(share_user_count), 0)::BIGINT AS shares, coalesce(sum(comment_count), 0)::BIGINT AS comments,
         coalesce(sum(collection_user), 0)::BIGINT AS collections, avg(read_avg_time) AS mt
  FROM article_traffic WHERE publish_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
)
SELECT articles, readers, reads, likes, shares, comments, collections,
       CASE WHEN articles = 0 THEN 0 ELSE round_even(readers * 10.0 / articles, 0) / 10 END::DOUBLE AS readers_per_article,
       CASE WHEN mt IS NULL OR mt = 0 THEN NULL ELSE round_even(mt * 100, 0) / 100 END::DOUBLE AS avg_read_time
FROM t
