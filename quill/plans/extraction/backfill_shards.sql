-- Half-open day-by-100,000-id shards with row counts.
SELECT date_trunc('day', created_at) AS day_start, (id // 100000) * 100000 AS id_start,
       (id // 100000) * 100000 + 100000 AS id_end, count(*) AS rows, min(id) AS min_id, max(id) AS max_id
FROM comments GROUP BY 1, 2
