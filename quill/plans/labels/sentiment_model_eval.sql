-- Positive lexicon sentiment (> 0) against the most frequent reviewer sentiment (ties left out).
WITH l AS (SELECT DISTINCT ON (label_id) * FROM review_labels ORDER BY label_id), v AS (
  SELECT comment_id, reviewer_id, arg_max(sentiment, (labeled_at, label_id)) AS vote
  FROM l WHERE sentiment IS NOT NULL GROUP BY 1, 2
), counts AS (SELECT comment_id, vote, count(*) AS n FROM v GROUP BY 1, 2),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY comment_id, n) AS same, max(n) OVER (PARTITION BY comment_id) AS top FROM counts
), truth AS (SELECT comment_id, vote AS label FROM ranked WHERE n = top AND same = 1),
c AS (SELECT id, lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS t FROM comments),
s AS (
  SELECT id, CASE WHEN length(t) > 0 THEN least(1.0, len(list_intersect(list_distinct(list_filter(string_split_regex(t, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')), ['good', 'great', 'love', 'excellent', 'happy'])) / 3.0) END AS sent
  FROM c
), rows AS (
  SELECT truth.label = 'positive' AS y, coalesce(s.sent > 0, false) AS p FROM truth JOIN s ON s.id = truth.comment_id
)
SELECT count(*) AS labeled, count(*) FILTER (WHERE y AND p) AS tp, count(*) FILTER (WHERE NOT y AND p) AS fp,
       count(*) FILTER (WHERE y AND NOT p) AS fn, count(*) FILTER (WHERE NOT y AND NOT p) AS tn,
       count(*) FILTER (WHERE y AND p) / nullif(count(*) FILTER (WHERE p), 0)::DOUBLE AS precision,
       count(*) FILTER (WHERE y AND p) / nullif(count(*) FILTER (WHERE y), 0)::DOUBLE AS recall
FROM rows
