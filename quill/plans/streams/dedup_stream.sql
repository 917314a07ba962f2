-- Per (key, value) group, nulls equal: keep the first row, then each first row at least one hour
-- after the last kept one, in (timestamp, partition, offset) order.
WITH RECURSIVE g AS (
  SELECT partition, "offset", timestamp, key, value,
         row_number() OVER (PARTITION BY key, value ORDER BY timestamp, partition, "offset") AS rn
  FROM raw_messages
), chain AS (
  SELECT key, value, timestamp, partition, "offset", rn FROM g WHERE rn = 1
  UNION ALL
  SELECT n.key, n.value, n.timestamp, n.partition, n."offset", n.rn
  FROM chain c, LATERAL (
    SELECT * FROM g
    WHERE g.key IS NOT DISTINCT FROM c.key AND g.value IS NOT DISTINCT FROM c.value
      AND g.timestamp >= c.timestamp + INTERVAL 1 HOUR
    ORDER BY g.timestamp, g.partition, g."offset" LIMIT 1
  ) n
)
SELECT partition, "offset", timestamp, key FROM chain
