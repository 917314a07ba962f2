-- Comments created more than 600 s before the newest comment with a smaller id.
WITH w AS (
  SELECT id, user_id, created_at,
         max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM comments
)
SELECT id AS comment_id, user_id, created_at, newest_before,
       (epoch_us(newest_before) - epoch_us(created_at)) / 1e6 AS lag_seconds
FROM w WHERE (epoch_us(newest_before) - epoch_us(created_at)) / 1e6 > 600
