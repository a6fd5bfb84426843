-- Lifetime traffic of articles published 2025-07-01..2026-06-30 with account names, by readers.
SELECT row_number() OVER (ORDER BY t.read_user_count DESC NULLS LAST, t.publish_date DESC NULLS LAST, t.account_id, t.external_id)::BIGINT AS seq,
       t.account_id, m.name AS account_name, t.external_id, t.title, t.publish_date, t.read_user_count, t.read_count,
       t.like_user, t.share_user_count, t.comment_count, t.collection_user, t.read_avg_time
FROM article_traffic t JOIN media_accounts m USING (account_id)
WHERE t.publish_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
