-- Current comments: per key the change with the greatest lsn (damaged copies resolve to the
-- most complete image, then the first arrival), unless it is a delete.
WITH ranked AS (
  SELECT key_id, after AS a, source.lsn AS lsn, op,
         row_number() OVER (PARTITION BY key_id ORDER BY source.lsn DESC,
           (after.user_id IS NOT NULL)::INT + (after.text IS NOT NULL)::INT + (after.created_at IS NOT NULL)::INT
           + (after.language IS NOT NULL)::INT + (after.metadata IS NOT NULL)::INT DESC, ts_ms) AS rn
  FROM change_events
)
SELECT key_id AS id, a.user_id, a.text, a.created_at, a.language, a.metadata, lsn, op
FROM ranked WHERE rn = 1 AND op <> 'd'
