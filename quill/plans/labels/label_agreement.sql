-- Reviewer agreement on toxicity per comment with at least two voting reviewers.
WITH l AS (SELECT DISTINCT ON (label_id) * FROM review_labels ORDER BY label_id), v AS (
  SELECT comment_id, reviewer_id, arg_max(toxic, (labeled_at, label_id)) AS vote
  FROM l WHERE toxic IS NOT NULL GROUP BY 1, 2
), per AS (
  SELECT comment_id, count(*) AS reviewers, count(*) FILTER (WHERE vote = 1) AS toxic_votes FROM v GROUP BY 1
)
SELECT comment_id, reviewers, toxic_votes,
       greatest(toxic_votes, reviewers - toxic_votes) / reviewers::DOUBLE AS agreement,
       CAST(CASE WHEN toxic_votes > reviewers - toxic_votes THEN 1
                 WHEN toxic_votes < reviewers - toxic_votes THEN 0 END AS INTEGER) AS majority
FROM per WHERE reviewers >= 2
