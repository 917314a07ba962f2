-- Given languages kept; unknown ones filled by the most stop-word hits.
WITH c AS (
  SELECT id AS comment_id,
         CASE WHEN language IS NULL OR language = '' THEN 'und' ELSE lower(language) END AS given,
         lower(trim(regexp_replace(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS cleaned
  FROM comments
), toks AS (
  SELECT DISTINCT comment_id, unnest(string_split_regex(cleaned, '[\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS word
  FROM c WHERE given = 'und' AND cleaned IS NOT NULL
), hits AS (
  SELECT t.comment_id, p.language, count(DISTINCT p.word) AS hits
  FROM toks t JOIN (SELECT DISTINCT language, word FROM language_profiles) p ON t.word = p.word
  GROUP BY 1, 2
), best AS (
  SELECT comment_id, arg_min(language, (-hits, language)) AS lang FROM hits GROUP BY 1
)
SELECT c.comment_id,
       CASE WHEN c.given <> 'und' THEN c.given ELSE coalesce(b.lang, 'und') END AS language,
       (c.given = 'und' AND b.lang IS NOT NULL) AS detected
FROM c LEFT JOIN best b ON b.comment_id = c.comment_id
