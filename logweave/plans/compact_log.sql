-- Last record of every (topic, partition, key); keyless records kept once.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_log),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM recs WHERE key IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp", key, value FROM ranked WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", "timestamp", key, value FROM recs WHERE key IS NULL
