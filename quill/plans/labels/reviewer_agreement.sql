-- Per reviewer: toxicity votes, votes with a majority among the other reviewers, and agreement with it.
WITH l AS (SELECT DISTINCT ON (label_id) * FROM review_labels ORDER BY label_id),
v AS (
  SELECT comment_id, reviewer_id, arg_max(toxic, (labeled_at, label_id)) AS vote
  FROM l WHERE toxic IS NOT NULL GROUP BY 1, 2
), t AS (SELECT comment_id, count(*) AS n, sum(vote) AS yes FROM v GROUP BY 1),
r AS (
  SELECT v.reviewer_id, v.vote,
         CASE WHEN (t.yes - v.vote) * 2 > t.n - 1 THEN 1 WHEN (t.yes - v.vote) * 2 < t.n - 1 THEN 0 END AS maj
  FROM v JOIN t USING (comment_id)
)
SELECT reviewer_id, count(*) AS votes, count(maj) AS compared, count(*) FILTER (WHERE vote = maj) AS agreed,
       count(*) FILTER (WHERE vote = maj) / nullif(count(maj), 0)::DOUBLE AS agreement
FROM r GROUP BY 1
