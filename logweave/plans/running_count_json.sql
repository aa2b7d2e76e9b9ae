-- Each key's running sum of valid JSON counts in (partition, offset) order.
WITH recs AS (SELECT DISTINCT "partition", "offset", key, decode(value) AS v FROM topic_log
              WHERE topic = 'counters' AND key IS NOT NULL AND value IS NOT NULL),
ok AS (SELECT decode(key) AS key, "partition", "offset", CAST(json_extract(v, '$.count') AS BIGINT) AS count FROM recs
       WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.count') AS BIGINT) IS NOT NULL)
SELECT key, "partition", "offset", count,
       sum(count) OVER (PARTITION BY key ORDER BY "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_sum
FROM ok
