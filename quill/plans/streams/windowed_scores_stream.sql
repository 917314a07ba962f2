-- Ten-minute publish-time windows per language: comments, mean scores, toxic comments.
WITH m AS (
  SELECT *, coalesce(decode(list_filter(headers, lambda h: h.key = 'schema_version')[1].value), '1') AS version,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM raw_messages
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
), c AS (
  SELECT CAST(j ->> '$.comment_id' AS BIGINT) AS comment_id, CAST(j ->> '$.user_id' AS BIGINT) AS user_id,
         -- Unicode lower case with the final-sigma rule (a word-final sigma becomes ς).
         regexp_replace(lower(trim(regexp_replace(j ->> '$.text', '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')),
                        '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS text,
         coalesce(lower(j ->> '$.language'), 'und') AS language, j ->> '$.created_at' AS created_at, timestamp
  FROM v WHERE reason IS NULL
), s AS (
  SELECT timestamp, language,
         list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')) AS toks
  FROM c WHERE text IS NOT NULL AND text <> ''
), sc AS (
  SELECT timestamp, language,
         least(1.0, len(list_intersect(toks, ['good', 'great', 'love', 'excellent', 'happy'])) / 3.0) AS sentiment,
         least(1.0, len(list_intersect(toks, ['hate', 'stupid', 'idiot', 'worst'])) / 2.0) AS toxicity
  FROM s
)
SELECT make_timestamp((epoch_us(timestamp) // 600000000) * 600000000) AS window_start, language,
       count(*) AS comments, avg(sentiment) AS mean_sentiment, avg(toxicity) AS mean_toxicity,
       count(*) FILTER (WHERE toxicity >= 0.5) AS toxic
FROM sc GROUP BY 1, 2
