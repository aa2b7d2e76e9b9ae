-- Counter totals per partition, key and 30-second interval of the partition's clock, the greatest timestamp so far.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", key, decode(value) AS v FROM topic_log WHERE topic = 'counters'),
timed AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS clock FROM recs),
ok AS (SELECT "partition", decode(key) AS key, to_timestamp(floor(epoch_us(clock) / 30000000) * 30) AS interval_start,
              CAST(json_extract(v, '$.count') AS BIGINT) AS c FROM timed
       WHERE key IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract(v, '$.count') AS BIGINT) IS NOT NULL),
changed AS (SELECT "partition", key, interval_start, count(*) AS updates, sum(c) AS change FROM ok GROUP BY ALL)
SELECT "partition", key, interval_start, updates,
       sum(change) OVER (PARTITION BY "partition", key ORDER BY interval_start)::BIGINT AS total
FROM changed
