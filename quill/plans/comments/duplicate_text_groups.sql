-- Cleaned texts found on at least three comments.
WITH rows AS (
  SELECT lower(trim(regexp_replace(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS text, user_id, created_at
  FROM comments
)
SELECT text, count(*) AS copies, count(DISTINCT user_id) AS users, min(created_at) AS first_at, max(created_at) AS last_at
FROM rows WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(*) >= 3
