-- Daily comments, distinct authors and blank comments per trimmed language.
WITH rows AS (
  SELECT CAST(created_at AS DATE) AS day,
         lower(regexp_replace(language, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS lang,
         user_id,
         lower(trim(regexp_replace(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS cleaned
  FROM comments
)
SELECT day, CASE WHEN lang IS NULL OR lang = '' THEN 'und' ELSE lang END AS language,
       count(*) AS comments, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE cleaned IS NULL OR cleaned = '') AS blank
FROM rows GROUP BY 1, 2
