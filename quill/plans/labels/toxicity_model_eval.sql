-- Lexicon toxicity (>= 0.5) against reviewer majority votes: confusion, precision, recall.
WITH l AS (SELECT DISTINCT ON (label_id) * FROM review_labels ORDER BY label_id), v AS (
  SELECT comment_id, reviewer_id, arg_max(toxic, (labeled_at, label_id)) AS vote
  FROM l WHERE toxic IS NOT NULL GROUP BY 1, 2
), truth AS (
  SELECT comment_id, count(*) FILTER (WHERE vote = 1) AS yes, count(*) FILTER (WHERE vote = 0) AS no
  FROM v GROUP BY 1 HAVING count(*) FILTER (WHERE vote = 1) <> count(*) FILTER (WHERE vote = 0)
), c AS (SELECT id, lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS t FROM comments),
s AS (
  SELECT id, CASE WHEN length(t) > 0 THEN least(1.0, len(list_intersect(list_distinct(list_filter(string_split_regex(t, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')), ['hate', 'stupid', 'idiot', 'worst'])) / 2.0) END AS tox
  FROM c
), rows AS (
  SELECT truth.yes > truth.no AS y, coalesce(s.tox >= 0.5, false) AS p FROM truth JOIN s ON s.id = truth.comment_id
)
SELECT count(*) AS labeled, count(*) FILTER (WHERE y AND p) AS tp, count(*) FILTER (WHERE NOT y AND p) AS fp,
       count(*) FILTER (WHERE y AND NOT p) AS fn, count(*) FILTER (WHERE NOT y AND NOT p) AS tn,
       count(*) FILTER (WHERE y AND p) / nullif(count(*) FILTER (WHERE p), 0)::DOUBLE AS precision,
       count(*) FILTER (WHERE y AND p) / nullif(count(*) FILTER (WHERE y), 0)::DOUBLE AS recall
FROM rows
