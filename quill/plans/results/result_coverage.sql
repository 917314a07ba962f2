-- Daily share of scorable comments with a result from an active model version.
WITH s AS (
  SELECT id, created_at FROM comments
  WHERE length(lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '))) > 0
), cov AS (
  SELECT DISTINCT r.comment_id FROM results_feed r JOIN model_versions m USING (model_version) WHERE m.status = 'active'
)
SELECT CAST(s.created_at AS DATE) AS day, count(*) AS comments, count(cov.comment_id) AS covered,
       count(cov.comment_id) / count(*)::DOUBLE AS coverage
FROM s LEFT JOIN cov ON cov.comment_id = s.id GROUP BY 1
