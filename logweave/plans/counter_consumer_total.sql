-- One running total over all keys in (timestamp, partition, offset) order.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", key, decode(value) AS v FROM topic_log
              WHERE topic = 'counters' AND value IS NOT NULL),
ok AS (SELECT "partition", "offset", "timestamp", decode(key) AS key, CAST(json_extract(v, '$.count') AS BIGINT) AS count
       FROM recs WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.count') AS BIGINT) IS NOT NULL)
SELECT "partition", "offset", "timestamp", key, count,
       sum(count) OVER (ORDER BY "timestamp", "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM ok
