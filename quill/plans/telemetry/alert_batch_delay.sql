-- Batches slower than twice the mean latency of the worker's previous 20 batches.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id), l AS (
  SELECT batch_id, worker, ts, latency_ms,
         avg(latency_ms) OVER (PARTITION BY worker ORDER BY ts, batch_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS baseline_ms
  FROM b WHERE latency_ms IS NOT NULL
)
SELECT * FROM l WHERE latency_ms > 2 * baseline_ms
