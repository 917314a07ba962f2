-- Per five-minute window and stage: batches, continuous p50 and p95, and maximum latency.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id)
SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start, stage, count(*) AS batches,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM b WHERE latency_ms IS NOT NULL GROUP BY 1, 2
