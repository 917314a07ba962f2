-- Deliveries, keys, redelivered keys, identical copies and changed keys per model version.
WITH d AS (
  SELECT comment_id, sentiment, toxicity, embedding, processed_at, model_version, count(*) AS copies
  FROM results_feed GROUP BY ALL
), k AS (
  SELECT model_version, comment_id, sum(copies) AS n, count(*) AS distinct_rows,
         count(DISTINCT (sentiment, toxicity, embedding)) AS payloads
  FROM d GROUP BY 1, 2
)
SELECT model_version, sum(n)::BIGINT AS deliveries, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS redelivered_keys,
       sum(n - distinct_rows)::BIGINT AS identical_copies, count(*) FILTER (WHERE payloads > 1) AS changed_keys
FROM k GROUP BY 1
