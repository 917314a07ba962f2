-- Per-author volume, scored and toxic comments, mean toxicity, first and last time.
WITH rows AS (
  SELECT user_id, created_at,
         lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS text
  FROM comments
), scored AS (
  SELECT *, CASE WHEN length(text) > 0 THEN
           least(1.0, len(list_intersect(list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')),
                                         ['hate', 'stupid', 'idiot', 'worst'])) / 2.0) END AS toxicity
  FROM rows
)
SELECT user_id, count(*) AS comments, count(toxicity) AS scored,
       count(*) FILTER (WHERE toxicity >= 0.5) AS toxic, avg(toxicity) AS mean_toxicity,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM scored GROUP BY user_id
