-- Comments per (language, lexicon word) whose distinct tokens hold the word.
WITH ev AS (
  SELECT lower(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS text,
         CASE WHEN language IS NULL OR language = '' THEN 'und' ELSE lower(language) END AS language
  FROM comments
), words AS (
  SELECT language, unnest(list_intersect(list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')),
         ['good', 'great', 'love', 'excellent', 'happy', 'hate', 'stupid', 'idiot', 'worst'])) AS word
  FROM ev WHERE length(text) > 0
)
SELECT language, word,
       CASE WHEN word IN ('good', 'great', 'love', 'excellent', 'happy') THEN 'positive' ELSE 'toxic' END AS lexicon,
       count(*) AS comments
FROM words GROUP BY language, word
