-- Every comment after the job's latest saved cursor, as raw events, in keyset pages of 10,000.
WITH cur AS (
  SELECT last_created_at AS c_ts, last_id AS c_id FROM extract_cursors WHERE job = 'comments-extract'
  ORDER BY saved_at DESC, last_created_at DESC, last_id DESC LIMIT 1
), rows AS (
  SELECT c.* FROM comments c, cur
  WHERE c.created_at > cur.c_ts OR (c.created_at = cur.c_ts AND c.id > cur.c_id)
)
SELECT id AS comment_id, user_id, coalesce(text, '') AS text,
       CASE WHEN language IS NULL OR language = '' THEN 'und' ELSE language END AS language,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN ''
              ELSE '.' || lpad(CAST(epoch_us(created_at) % 1000000 AS VARCHAR), 6, '0') END AS created_at,
       CASE WHEN metadata IS NULL OR trim(metadata) IN ('null', '{}', '') THEN '{}' ELSE metadata END AS metadata,
       CAST((row_number() OVER (ORDER BY created_at, id) - 1) // 10000 + 1 AS INTEGER) AS page
FROM rows
