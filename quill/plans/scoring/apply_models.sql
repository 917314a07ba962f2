-- Toxicity and embedding for every kept comment; sentiment not run.
WITH c AS (
  SELECT id AS comment_id,
         -- Unicode lower case: a word-final sigma becomes ς and İ becomes i plus a combining dot.
         regexp_replace(lower(replace(trim(regexp_replace(coalesce(text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775))),
                        '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS text
  FROM comments
), k AS (
  SELECT comment_id, text, hex(encode(text)) AS h,
         list_distinct(list_filter(string_split_regex(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')) AS toks,
         CASE WHEN length(text) < 32 THEN 'light' WHEN length(text) < 280 THEN 'standard' ELSE 'heavy' END AS task_type
  FROM c WHERE length(text) > 0
), bytes AS (
  SELECT comment_id, i % 64 AS slot, ('0x' || substr(h, 2 * i + 1, 2))::INTEGER % 13 AS b
  FROM k, range(octet_length(encode(text))) t(i)
), slots AS (
  SELECT comment_id, slot, sum(b) AS s FROM bytes GROUP BY 1, 2
), full_slots AS (
  SELECT k.comment_id, r.slot, coalesce(s.s, 0) AS s
  FROM k CROSS JOIN range(64) r(slot) LEFT JOIN slots s ON s.comment_id = k.comment_id AND s.slot = r.slot
), emb AS (
  SELECT comment_id, list(s / (norm + 13e-6) ORDER BY slot) AS embedding
  FROM (SELECT *, sqrt(sum(s * s) OVER (PARTITION BY comment_id)) AS norm FROM full_slots) GROUP BY 1
), scored AS (
  SELECT k.comment_id, k.text, k.task_type,
         least(1.0, len(list_intersect(k.toks, ['good', 'great', 'love', 'excellent', 'happy'])) / 3.0) AS sentiment,
         least(1.0, len(list_intersect(k.toks, ['hate', 'stupid', 'idiot', 'worst'])) / 2.0) AS toxicity,
         e.embedding
  FROM k JOIN emb e USING (comment_id)
)
SELECT comment_id, NULL::DOUBLE AS sentiment, toxicity, embedding FROM scored
