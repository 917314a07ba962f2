-- The twenty authors with the most toxic comments; ties go to the smaller id.
WITH rows AS (
  SELECT user_id,
         lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS text
  FROM comments
), scored AS (
  SELECT user_id, CASE WHEN length(text) > 0 THEN
           least(1.0, len(list_intersect(list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')),
                                         ['hate', 'stupid', 'idiot', 'worst'])) / 2.0) END AS toxicity
  FROM rows
), per_user AS (
  SELECT user_id, count(*) FILTER (WHERE toxicity >= 0.5) AS toxic, count(*) AS comments
  FROM scored GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY toxic DESC, user_id) AS INTEGER) AS rank, user_id, toxic, comments
FROM per_user WHERE toxic >= 1
ORDER BY toxic DESC, user_id LIMIT 20
