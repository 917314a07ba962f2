-- Gaps over 120 s between an extractor's non-empty batches, and the open gap up to 2026-03-01.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id), g AS (
  SELECT worker, ts AS gap_start, lead(ts) OVER (PARTITION BY worker ORDER BY ts, batch_id) AS next_ts
  FROM b WHERE stage = 'extract' AND records > 0
), c AS (
  SELECT worker, gap_start, coalesce(next_ts, TIMESTAMPTZ '2026-03-01 00:00:00+00') AS gap_end, next_ts IS NULL AS open
  FROM g
)
SELECT worker, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s, open
FROM c WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 120
