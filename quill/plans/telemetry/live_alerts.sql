-- Alerts of four kinds, merged where those of a subject start together or overlap.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id),
marked AS (
  SELECT worker, ts, sum(CASE WHEN backlog > 100000 THEN 0 ELSE 1 END)
           OVER (PARTITION BY worker ORDER BY ts, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         coalesce(backlog > 100000, false) AS breach
  FROM b
), latencies AS (
  SELECT worker, ts, latency_ms,
         avg(latency_ms) OVER (PARTITION BY worker ORDER BY ts, batch_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS baseline_ms
  FROM b WHERE latency_ms IS NOT NULL
), windows AS (
  SELECT model, make_timestamptz((epoch_us(ts) // 60000000 - k) * 60000000) AS s, sum(errors) AS errors, sum(coalesce(records, 0)) AS records
  FROM b, range(5) t(k) WHERE stage = 'score' GROUP BY 1, 2
), outputs AS (
  SELECT worker, ts AS s, coalesce(lead(ts) OVER (PARTITION BY worker ORDER BY ts, batch_id), TIMESTAMPTZ '2026-03-01 00:00:00+00') AS e
  FROM b WHERE stage = 'extract' AND records > 0
), alerts AS (
  SELECT 'lag' AS kind, worker AS subject, min(ts) AS s, max(ts) AS e FROM marked WHERE breach GROUP BY worker, run
  HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= 600000000
  UNION ALL SELECT 'delay', worker, ts, ts FROM latencies WHERE latency_ms > 2 * baseline_ms
  UNION ALL SELECT 'errors', model, s, s + INTERVAL 5 MINUTE FROM windows WHERE records > 0 AND errors / records::DOUBLE > 0.01
  UNION ALL SELECT 'silence', worker, s, e FROM outputs WHERE epoch_us(e) - epoch_us(s) > 120000000
), apart AS (
  SELECT *, CASE WHEN s = lag(s) OVER w OR s < max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS first
  FROM alerts WINDOW w AS (PARTITION BY kind, subject ORDER BY s, e)
), numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY kind, subject ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS number FROM apart
)
SELECT kind, subject, min(s) AS started_at, max(e) AS ended_at, count(*) AS alerts
FROM numbered GROUP BY kind, subject, number
