-- Daily distribution of seconds from comment creation to first result per model version.
WITH first AS (
  SELECT comment_id, model_version, min(CAST(processed_at AS TIMESTAMPTZ)) AS first_at FROM results_feed GROUP BY 1, 2
), j AS (
  SELECT f.model_version, f.first_at, (epoch_us(f.first_at) - epoch_us(c.created_at)) / 1e6 AS lat
  FROM first f JOIN comments c ON c.id = f.comment_id
)
SELECT model_version, CAST(first_at AS DATE) AS day, count(*) AS results, quantile_cont(lat, 0.5) AS p50_s,
       quantile_cont(lat, 0.95) AS p95_s, max(lat) AS max_s
FROM j GROUP BY 1, 2
