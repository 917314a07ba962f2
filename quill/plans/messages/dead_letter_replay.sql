-- Dead letters with the latest repair applied, and the first reason that still holds.
WITH checked AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM raw_messages ORDER BY topic, partition, "offset"
), fixes AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value, headers
  FROM dead_letter_fixes ORDER BY topic, partition, "offset", fixed_at DESC, fix_id DESC
), states AS (
  SELECT topic, partition, "offset", value, headers, false AS repaired FROM checked
  UNION ALL
  SELECT c.topic, c.partition, c."offset", CASE WHEN r.topic IS NULL THEN c.value ELSE r.value END,
         CASE WHEN r.topic IS NULL THEN c.headers ELSE r.headers END, true
  FROM checked c LEFT JOIN fixes r USING (topic, partition, "offset")
), m AS (
  SELECT *, coalesce(decode(list_filter(headers, lambda h: h.key = 'schema_version')[1].value), '1') AS version,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM states
), v AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty_payload'
      WHEN version NOT IN ('1', '2') THEN 'unknown_version'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT'
        OR coalesce(json_type(j, '$.comment_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(j, '$.user_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN 'malformed'
      WHEN coalesce(json_type(j, '$.comment_id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.text'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.created_at'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(j, '$.created_at') <> 'VARCHAR'
        OR NOT regexp_full_match(j ->> '$.created_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
        OR try_strptime(substr(j ->> '$.created_at', 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM m
)
SELECT a.topic, a.partition, a."offset", a.value, a.reason
FROM v a JOIN v b USING (topic, partition, "offset")
WHERE a.repaired AND NOT b.repaired AND b.reason IS NOT NULL
