-- Per commit day: changes and continuous p50, p95 and max of commit-to-first-arrival delay.
WITH first AS (
  SELECT source.lsn AS lsn, min(ts_ms) AS first_ms, min(source.ts_ms) AS commit_ms FROM change_events GROUP BY 1
)
SELECT CAST(make_timestamp(commit_ms * 1000) AS DATE) AS day, count(*) AS changes,
       quantile_cont((first_ms - commit_ms) / 1000.0, 0.5) AS p50_s,
       quantile_cont((first_ms - commit_ms) / 1000.0, 0.95) AS p95_s,
       max((first_ms - commit_ms) / 1000.0) AS max_s
FROM first GROUP BY 1
