-- Per true language: documents, correctly detected, undetected, accuracy.
WITH toks AS (
  SELECT DISTINCT doc_id,
         unnest(string_split_regex(lower(trim(regexp_replace(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')),
                                   '[\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS word
  FROM documents WHERE text IS NOT NULL
), hits AS (
  SELECT t.doc_id, p.language, count(DISTINCT p.word) AS hits
  FROM toks t JOIN (SELECT DISTINCT language, word FROM language_profiles) p ON t.word = p.word
  GROUP BY 1, 2
), best AS (
  SELECT doc_id, arg_min(language, (-hits, language)) AS lang FROM hits GROUP BY 1
), det AS (
  SELECT d.doc_id, d.lang, coalesce(b.lang, 'und') AS detected FROM documents d LEFT JOIN best b USING (doc_id)
)
SELECT lang, count(*) AS documents, count(*) FILTER (WHERE detected = lang) AS correct,
       count(*) FILTER (WHERE detected = 'und') AS undetected,
       count(*) FILTER (WHERE detected = lang) / count(*)::DOUBLE AS accuracy
FROM det GROUP BY lang
