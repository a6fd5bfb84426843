-- Content accounts left after purging account 13.
SELECT account_id, platform, app_id, name, enabled FROM media_accounts WHERE account_id IS DISTINCT FROM 13
