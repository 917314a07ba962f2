-- Runs of consecutive batches of a worker with backlog over 100,000 lasting ten minutes or more.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM telemetry ORDER BY batch_id), r AS (
  SELECT *, coalesce(backlog > 100000, false) AS breach,
         sum(CASE WHEN coalesce(backlog > 100000, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY worker ORDER BY ts, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM b
), runs AS (
  SELECT worker, run, min(stage) AS stage, min(ts) AS run_start, max(ts) AS run_end,
         count(*) AS batches, max(backlog) AS max_backlog
  FROM r WHERE breach GROUP BY worker, run
)
SELECT worker, stage, run_start, run_end, batches, max_backlog FROM runs
WHERE epoch_us(run_end) - epoch_us(run_start) >= 600000000
