-- Per given language: comments, and stop-word detections that agree, disagree or find nothing.
WITH c AS (
  SELECT id AS comment_id,
         CASE WHEN language IS NULL OR language = '' THEN 'und' ELSE lower(language) END AS given,
         lower(trim(regexp_replace(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS cleaned
  FROM comments
), toks AS (
  SELECT DISTINCT comment_id, unnest(string_split_regex(cleaned, '[\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS word
  FROM c WHERE cleaned IS NOT NULL
), hits AS (
  SELECT t.comment_id, p.language, count(DISTINCT p.word) AS hits
  FROM toks t JOIN (SELECT DISTINCT language, word FROM language_profiles) p ON t.word = p.word
  GROUP BY 1, 2
), best AS (
  SELECT comment_id, arg_min(language, (-hits, language)) AS lang FROM hits GROUP BY 1
), d AS (
  SELECT c.given, coalesce(b.lang, 'und') AS det, split_part(c.given, '-', 1) AS base
  FROM c LEFT JOIN best b USING (comment_id)
)
SELECT given AS language, count(*) AS comments, count(*) FILTER (WHERE det = 'und') AS undetected,
       count(*) FILTER (WHERE det <> 'und' AND det = base) AS agree,
       count(*) FILTER (WHERE det <> 'und' AND det <> base) AS disagree,
       count(*) FILTER (WHERE det <> 'und' AND det = base)
         / nullif(count(*) FILTER (WHERE det <> 'und'), 0)::DOUBLE AS agreement
FROM d GROUP BY 1
