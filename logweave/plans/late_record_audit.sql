-- Records more than 24 hours older than the latest earlier record of their partition.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM recs)
SELECT topic, "partition", "offset", "timestamp", max_seen,
       floor((epoch_us(max_seen) - epoch_us("timestamp")) / 1000)::BIGINT AS lateness_ms
FROM m WHERE "timestamp" < max_seen - INTERVAL 24 HOUR
