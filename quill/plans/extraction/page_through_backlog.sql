-- Keyset pages of 1,000 from the origin: page and position from the rank in (created_at, id) order.
SELECT id AS comment_id,
       CAST((row_number() OVER (ORDER BY created_at, id) - 1) // 1000 + 1 AS INTEGER) AS page,
       CAST((row_number() OVER (ORDER BY created_at, id) - 1) % 1000 + 1 AS INTEGER) AS position
FROM comments
