-- Candidate v1.1.0 against baseline v1.0.0 on comments scored by both.
WITH f AS (
  SELECT comment_id, model_version, sentiment, toxicity, embedding, CAST(processed_at AS TIMESTAMPTZ) AS processed_at
  FROM results_feed
), u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id, model_version
              ORDER BY processed_at DESC, toxicity DESC NULLS LAST, sentiment DESC NULLS LAST, embedding DESC NULLS LAST) AS rn
    FROM f) WHERE rn = 1
)
SELECT count(*) AS comments, avg(abs(a.sentiment - b.sentiment)) AS mean_abs_sentiment_diff,
       avg(abs(a.toxicity - b.toxicity)) AS mean_abs_toxicity_diff,
       count(*) FILTER (WHERE (a.toxicity >= 0.5) <> (b.toxicity >= 0.5)) AS flipped
FROM u a JOIN u b ON a.comment_id = b.comment_id AND a.model_version = 'v1.0.0' AND b.model_version = 'v1.1.0'
