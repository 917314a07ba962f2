-- A trace id per message: the first non-empty trace_id header, else MD5 of key and value bytes.
WITH t AS (
  SELECT partition, "offset", key, value,
         decode(list_filter(headers, lambda h: h.key = 'trace_id')[1].value) AS given
  FROM raw_messages
)
SELECT partition, "offset",
       CASE WHEN given IS NOT NULL AND given <> '' THEN given
            ELSE md5(coalesce(key, ''::BLOB) || coalesce(value, ''::BLOB)) END AS trace_id,
       NOT (given IS NOT NULL AND given <> '') AS derived
FROM t
