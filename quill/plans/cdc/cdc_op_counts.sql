-- Per commit hour and op: distinct changes, deliveries and redeliveries.
SELECT date_trunc('hour', make_timestamp(source.ts_ms * 1000)) AS hour_start, op,
       count(DISTINCT source.lsn) AS changes, count(*) AS deliveries,
       count(*) - count(DISTINCT source.lsn) AS redelivered
FROM change_events GROUP BY 1, 2
