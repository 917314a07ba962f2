-- Per-minute messages, bytes and distinct non-null keys of the raw topic.
SELECT date_trunc('minute', timestamp) AS minute_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS bytes, count(DISTINCT key) AS distinct_keys
FROM raw_messages GROUP BY 1
