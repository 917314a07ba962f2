-- The twenty most active authors and their share of all comments.
WITH per_user AS (SELECT user_id, count(*) AS comments FROM comments GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, user_id) AS INTEGER) AS rank, user_id, comments,
       comments / (SELECT count(*) FROM comments)::DOUBLE AS share
FROM per_user ORDER BY comments DESC, user_id LIMIT 20
