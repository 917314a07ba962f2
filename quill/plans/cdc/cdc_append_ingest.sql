-- One raw event per distinct create, snapshot read or update change.
WITH changes AS (
  SELECT source.lsn AS lsn, arg_min(op, ts_ms) AS op, arg_min(after, ts_ms) AS a
  FROM change_events GROUP BY 1
)
SELECT lsn, op, a.id AS comment_id, a.user_id, coalesce(a.text, '') AS text,
       CASE WHEN a.language IS NULL OR a.language = '' THEN 'und' ELSE a.language END AS language,
       strftime(a.created_at, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN epoch_us(a.created_at) % 1000000 = 0 THEN ''
              ELSE '.' || lpad(CAST(epoch_us(a.created_at) % 1000000 AS VARCHAR), 6, '0') END AS created_at,
       CASE WHEN a.metadata IS NULL OR trim(a.metadata) IN ('null', '{}', '') THEN '{}' ELSE a.metadata END AS metadata
FROM changes WHERE op IN ('c', 'r', 'u')
