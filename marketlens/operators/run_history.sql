-- Newest 50 pipeline runs with account names (NULL for missing accounts).
SELECT row_number() OVER (ORDER BY r.started_at DESC, r.run_id DESC)::INTEGER AS seq, r.run_id, r.pipeline, r.account_id,
       m.name AS account_name, r.started_at, r.finished_at, r.status, r.rows_upserted
FROM pipeline_runs r LEFT JOIN media_accounts m USING (account_id)
QUALIFY seq <= 50
