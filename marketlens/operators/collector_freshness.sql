-- Per pipeline at 2026-07-01 00:00: hours since the latest run start and its state (stale after 30 h).
WITH p(pipeline) AS (VALUES ('wechat_sync'), ('xhs_collector'), ('zhihu_collector'), ('pgy_collector')),
l AS (
  SELECT pipeline, max(started_at) AS last_started FROM pipeline_runs
  WHERE started_at <= TIMESTAMP '2026-07-01 00:00:00' AND (pipeline <> 'wechat_sync' OR source = 'api')
  GROUP BY 1
)
SELECT p.pipeline, l.last_started,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.last_started)) / 3600000000.0 AS age_hours,
       CASE WHEN l.last_started IS NULL THEN 'never_ran'
            WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.last_started)) / 3600000000.0 > 30 THEN 'stale'
            ELSE 'ok' END AS state
FROM p LEFT JOIN l USING (pipeline)
