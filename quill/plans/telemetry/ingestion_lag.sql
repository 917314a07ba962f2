-- Per five-minute window and stage: worst event-time lag and backlog of the latest batch reporting one.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id)
SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start, stage,
       max((epoch_us(ts) - epoch_us(max_event_time)) / 1e6) AS max_lag_s,
       arg_max(backlog, (ts, batch_id)) FILTER (WHERE backlog IS NOT NULL) AS last_backlog
FROM b GROUP BY 1, 2
