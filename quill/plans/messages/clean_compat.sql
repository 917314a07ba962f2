-- Every message decoded with the first cleaner's fixed schema, then its trim, lower-case and
-- literal backslash-s replacement; text blank after stripping U+0020 is dropped.
WITH d AS (
  SELECT CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value))
              AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM raw_messages
), f AS (
  SELECT CASE WHEN json_type(j, '$.comment_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.comment_id' AS BIGINT) END AS comment_id,
         CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.user_id' AS BIGINT) END AS user_id,
         j ->> '$.text' AS text, j ->> '$.language' AS language, j ->> '$.created_at' AS created_at
  FROM d
), c AS (
  SELECT comment_id, user_id,
         -- Unicode lower case with the final-sigma rule (a word-final sigma becomes ς).
         regexp_replace(regexp_replace(lower(trim(text, ' ')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), '\\s+', ' ', 'g') AS text,
         coalesce(regexp_replace(lower(language), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), 'und') AS language, created_at
  FROM f WHERE text IS NOT NULL AND length(trim(text, ' ')) > 0
)
SELECT comment_id, user_id, text, language, created_at,
       CASE WHEN length(text) < 32 THEN 'light' WHEN length(text) < 280 THEN 'standard' ELSE 'heavy' END AS task_type
FROM c
