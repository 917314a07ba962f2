-- The lake's rows, unchanged by compaction.
WITH f AS (
  SELECT comment_id, model_version, sentiment, toxicity, embedding, CAST(processed_at AS TIMESTAMPTZ) AS processed_at
  FROM results_feed
), u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id, model_version
              ORDER BY processed_at DESC, toxicity DESC NULLS LAST, sentiment DESC NULLS LAST, embedding DESC NULLS LAST) AS rn
    FROM f) WHERE rn = 1
), langs AS (
  SELECT id, lower(regexp_replace(language, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS lang FROM comments
), lake AS (
  SELECT u.*, CAST(u.processed_at AS DATE) AS dt,
         CASE WHEN l.lang IS NULL OR l.lang = '' THEN 'und' ELSE l.lang END AS language
  FROM u LEFT JOIN langs l ON l.id = u.comment_id
)
SELECT comment_id, model_version, sentiment, toxicity, embedding, processed_at, dt, language FROM lake
