-- Per five-minute window, stage and model: batches, records, mean batch size and records per second.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id)
SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start, stage, coalesce(model, '') AS model, count(*) AS batches,
       sum(coalesce(records, 0)) AS records, sum(coalesce(records, 0)) / count(*) AS mean_batch,
       sum(coalesce(records, 0)) / 300.0 AS records_per_s
FROM b GROUP BY 1, 2, 3
