-- Score totals by language and task size with subtotals and a grand total.
WITH ev AS (
  SELECT id, user_id,
         lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS text,
         CASE WHEN language IS NULL OR language = '' THEN 'und' ELSE lower(language) END AS language
  FROM comments
), kept AS (
  SELECT *, list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')) AS toks
  FROM ev WHERE length(text) > 0
), hits AS (
  SELECT language,
         CASE WHEN length(text) < 32 THEN 'light' WHEN length(text) < 280 THEN 'standard' ELSE 'heavy' END AS task_type,
         least(3, len(list_intersect(toks, ['good', 'great', 'love', 'excellent', 'happy']))) AS p,
         least(2, len(list_intersect(toks, ['hate', 'stupid', 'idiot', 'worst']))) AS t
  FROM kept
)
SELECT language, task_type, count(*) AS comments, sum(p)::BIGINT AS positive_hits, sum(t)::BIGINT AS toxic_hits,
       sum(p) / (3.0 * count(*)) AS mean_sentiment, sum(t) / (2.0 * count(*)) AS mean_toxicity
FROM hits GROUP BY CUBE (language, task_type)
