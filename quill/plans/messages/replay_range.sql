-- Messages published on 2026-02-20 re-cleaned and re-scored under v1.0.1, latest message per comment.
WITH m AS (
  SELECT *, coalesce(decode(list_filter(headers, lambda h: h.key = 'schema_version')[1].value), '1') AS version,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM raw_messages
  WHERE timestamp >= TIMESTAMPTZ '2026-02-20 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-02-21 00:00:00+00'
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
  SELECT CAST(j ->> '$.comment_id' AS BIGINT) AS comment_id, timestamp, partition, "offset",
         -- Unicode lower case: a word-final sigma becomes ς and İ becomes i plus a combining dot.
         regexp_replace(lower(replace(trim(regexp_replace(j ->> '$.text', '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '),
                                      'İ', 'i' || chr(775))), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS text
  FROM v WHERE reason IS NULL
), k AS (
  SELECT comment_id, arg_max(text, (timestamp, partition, "offset")) AS text
  FROM c WHERE text IS NOT NULL AND text <> '' GROUP BY 1
), kk AS (
  SELECT comment_id, text, hex(encode(text)) AS h,
         list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')) AS toks
  FROM k
), bytes AS (
  SELECT comment_id, i % 64 AS slot, ('0x' || substr(h, 2 * i + 1, 2))::INTEGER % 13 AS b
  FROM kk, range(octet_length(encode(text))) t(i)
), slots AS (SELECT comment_id, slot, sum(b) AS s FROM bytes GROUP BY 1, 2),
full_slots AS (
  SELECT kk.comment_id, r.slot, coalesce(s.s, 0) AS s
  FROM kk CROSS JOIN range(64) r(slot) LEFT JOIN slots s ON s.comment_id = kk.comment_id AND s.slot = r.slot
), emb AS (
  SELECT comment_id, list(s / (norm + 13e-6) ORDER BY slot) AS embedding
  FROM (SELECT *, sqrt(sum(s * s) OVER (PARTITION BY comment_id)) AS norm FROM full_slots) GROUP BY 1
)
SELECT kk.comment_id,
       least(1.0, len(list_intersect(kk.toks, ['good', 'great', 'love', 'excellent', 'happy'])) / 3.0) AS sentiment,
       least(1.0, len(list_intersect(kk.toks, ['hate', 'stupid', 'idiot', 'worst'])) / 2.0) AS toxicity,
       e.embedding, 'v1.0.1' AS model_version
FROM kk JOIN emb e USING (comment_id)
