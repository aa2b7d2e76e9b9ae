-- Records, payload bytes, keyless records and deletes per topic and UTC hour.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_log)
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) FILTER (WHERE key IS NULL) AS keyless_records, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM recs GROUP BY ALL
