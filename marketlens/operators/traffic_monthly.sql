-- Per publish month: articles and sums of readers, sharers and likes.
SELECT date_trunc('month', publish_date)::DATE AS month, count(*)::BIGINT AS articles,
       coalesce(sum(read_user_count), 0)::BIGINT AS readers, coalesce(sum(share_user_count), 0)::BIGINT AS sharers,
       coalesce(sum(like_user), 0)::BIGINT AS likes
FROM article_traffic WHERE publish_date IS NOT NULL GROUP BY 1
