-- Per-partition volume, offsets, distinct keys and share of the topic.
SELECT partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT key) AS distinct_keys, count(*) / (SELECT count(*) FROM raw_messages)::DOUBLE AS share
FROM raw_messages GROUP BY partition
