-- Per topic partition: rows, records, offset range and gaps, time range, nulls.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_log),
r AS (SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
             min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
             count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS tombstones
      FROM recs GROUP BY ALL),
w AS (SELECT topic, "partition", count(*) AS "rows" FROM topic_log GROUP BY ALL)
SELECT topic, "partition", "rows", records, "rows" - records AS repeated_rows, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing_offsets, min_timestamp, max_timestamp,
       null_keys, tombstones
FROM r JOIN w USING (topic, "partition")
