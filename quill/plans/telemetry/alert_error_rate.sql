-- Five-minute windows sliding by a minute per scoring model with error ratio over 1%.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id), w AS (
  SELECT make_timestamp((epoch_us(ts) // 60000000 - k) * 60000000) AS window_start, model, errors, records
  FROM b, range(5) t(k) WHERE stage = 'score'
), a AS (
  SELECT window_start, model, sum(coalesce(errors, 0)) AS errors, sum(coalesce(records, 0)) AS records
  FROM w GROUP BY 1, 2
)
SELECT window_start, model, errors, records, errors / records::DOUBLE AS error_rate
FROM a WHERE records > 0 AND errors / records::DOUBLE > 0.01
