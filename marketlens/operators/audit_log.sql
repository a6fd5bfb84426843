-- Newest 100 user actions with the user's email.
SELECT row_number() OVER (ORDER BY l.ts DESC, l.log_id DESC)::INTEGER AS seq, l.log_id, l.ts, l.user_id, u.email, l.action, l.detail
FROM operation_log l JOIN app_users u USING (user_id)
QUALIFY seq <= 100
