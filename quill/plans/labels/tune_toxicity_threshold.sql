-- Tries every toxicity that a model version gave as its threshold, and keeps the one with the best F1.
WITH r AS (
  SELECT DISTINCT ON (comment_id, model_version) comment_id, model_version, toxicity
  FROM results_feed
  ORDER BY comment_id, model_version, processed_at::TIMESTAMPTZ DESC, toxicity DESC
), l AS (SELECT DISTINCT ON (label_id) * FROM review_labels ORDER BY label_id), v AS (
  SELECT comment_id, reviewer_id, arg_max(toxic, (labeled_at, label_id)) AS vote
  FROM l WHERE toxic IS NOT NULL GROUP BY 1, 2
), truth AS (
  SELECT comment_id, sum(vote) * 2 > count(*) AS toxic FROM v GROUP BY 1 HAVING sum(vote) * 2 <> count(*)
), rows AS (SELECT * FROM r JOIN truth USING (comment_id)), tried AS (
  SELECT t.model_version, t.toxicity AS threshold, count(*) AS labeled,
         count(*) FILTER (WHERE x.toxic AND x.toxicity >= t.toxicity) AS tp,
         count(*) FILTER (WHERE NOT x.toxic AND x.toxicity >= t.toxicity) AS fp,
         count(*) FILTER (WHERE x.toxic AND x.toxicity < t.toxicity) AS fn
  FROM (SELECT DISTINCT model_version, toxicity FROM rows) t JOIN rows x USING (model_version)
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE x.toxic) > 0
), f AS (SELECT *, 2 * tp / (2 * tp + fp + fn)::DOUBLE AS f1 FROM tried)
SELECT DISTINCT ON (model_version) model_version, labeled, threshold, tp, fp, fn, f1
FROM f ORDER BY model_version, f1 DESC, threshold DESC
