-- Authors holding more than one percent of all comments, with exact counts.
SELECT user_id, count(*) AS comments_est FROM comments GROUP BY user_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM comments)
