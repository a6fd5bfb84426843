-- Current influencer notes: latest positional row per (account, note id).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT DISTINCT file_name, account_id, uploaded_at, row_number, cells FROM sheet_rows WHERE source = 'pgy' AND row_number >= 3),
cl AS (SELECT r.*, list_transform(r.cells, lambda x: CASE WHEN trim(x, ws.w) IN ('', '-') THEN NULL ELSE trim(x, ws.w) END) AS c FROM r, ws),
k AS (SELECT *, c[11] AS note_id FROM cl WHERE c[11] IS NOT NULL),
latest AS (
  SELECT *, min(uploaded_at) OVER (PARTITION BY account_id, note_id) AS created_at, uploaded_at AS updated_at FROM k
  QUALIFY row_number() OVER (PARTITION BY account_id, note_id ORDER BY uploaded_at DESC, file_name DESC, row_number DESC) = 1
),
notes AS (
  SELECT account_id,
         note_id,
         CASE WHEN regexp_full_match(c[1], '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN try_strptime(replace(c[1], '/', '-'), '%Y-%m-%d')::DATE END AS data_date,
         c[2] AS blogger_nickname,
         c[3] AS blogger_url,
         CASE WHEN regexp_full_match(c[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[4]::DOUBLE)::BIGINT END AS blogger_fans,
         c[6] AS note_title,
         c[7] AS note_url,
         c[8] AS note_type,
         CASE WHEN regexp_full_match(c[9], '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN try_strptime(replace(c[9], '/', '-'), '%Y-%m-%d')::DATE END AS publish_date,
         c[14] AS cooperation_name,
         CASE WHEN regexp_full_match(c[17], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(c[17] AS DECIMAL(12,2)) END AS blogger_quote,
         CASE WHEN regexp_full_match(c[18], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(c[18] AS DECIMAL(12,2)) END AS service_fee,
         CASE WHEN regexp_full_match(c[21], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[21]::DOUBLE)::BIGINT END AS impressions,
         CASE WHEN regexp_full_match(c[22], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[22]::DOUBLE)::BIGINT END AS reads,
         CASE WHEN regexp_full_match(c[23], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[23]::DOUBLE)::BIGINT END AS read_uv,
         CASE WHEN regexp_full_match(c[29], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[29]::DOUBLE)::BIGINT END AS interactions,
         CASE WHEN regexp_full_match(c[31], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[31]::DOUBLE)::BIGINT END AS likes,
         CASE WHEN regexp_full_match(c[32], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[32]::DOUBLE)::BIGINT END AS collects,
         CASE WHEN regexp_full_match(c[33], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[33]::DOUBLE)::BIGINT END AS comments,
         CASE WHEN regexp_full_match(c[34], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[34]::DOUBLE)::BIGINT END AS shares,
         CASE WHEN regexp_full_match(c[35], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[35]::DOUBLE)::BIGINT END AS follows,
         CASE WHEN regexp_full_match(c[36], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[36]::DOUBLE)::BIGINT END AS organic_impressions,
         CASE WHEN regexp_full_match(c[38], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[38]::DOUBLE)::BIGINT END AS paid_impressions,
         CASE WHEN regexp_full_match(c[40], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(c[40]::DOUBLE)::BIGINT END AS boosted_impressions,
         CASE WHEN regexp_full_match(c[54], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN c[54]::DOUBLE END AS cost_per_read,
         CASE WHEN regexp_full_match(c[55], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN c[55]::DOUBLE END AS cost_per_interaction,
         created_at, updated_at, c
  FROM latest
),
prep AS (
  SELECT * REPLACE (coalesce(blogger_fans, 0) AS blogger_fans, coalesce(impressions, 0) AS impressions, coalesce(reads, 0) AS reads,
         coalesce(interactions, 0) AS interactions, coalesce(likes, 0) AS likes, coalesce(collects, 0) AS collects,
         coalesce(comments, 0) AS comments, coalesce(shares, 0) AS shares, coalesce(follows, 0) AS follows,
         coalesce(organic_impressions, 0) AS organic_impressions, coalesce(paid_impressions, 0) AS paid_impressions,
         coalesce(boosted_impressions, 0) AS boosted_impressions, coalesce(cost_per_interaction, 0.0) AS cost_per_interaction),
         coalesce(cooperation_name, '未归类项目') AS campaign,
         (coalesce(blogger_quote, 0) + coalesce(service_fee, 0))::DECIMAL(22,2) AS cost
  FROM notes
)
SELECT * EXCLUDE (c) FROM notes
