-- Per five-minute window and stage: batches, records, errors, retries, dead letters, failures, error rate.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id)
SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start, stage, count(*) AS batches, sum(coalesce(records, 0)) AS records,
       sum(errors) AS errors, sum(retries) AS retries, sum(dead_letters) AS dead_letters,
       count(*) FILTER (WHERE failed) AS failed_batches,
       sum(errors) / nullif(sum(coalesce(records, 0)), 0)::DOUBLE AS error_rate
FROM b GROUP BY 1, 2
