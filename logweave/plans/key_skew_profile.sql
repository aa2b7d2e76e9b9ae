-- Per topic: records, keyless records, distinct keys, busiest key and its share.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_log),
k AS (SELECT topic, key, count(*) AS n FROM recs GROUP BY ALL),
t AS (SELECT topic, sum(n)::BIGINT AS records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_key_records,
             count(key) AS distinct_keys FROM k GROUP BY ALL),
top AS (SELECT topic, key, n FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key) rn
                                   FROM k WHERE key IS NOT NULL) WHERE rn = 1)
SELECT t.topic, records, null_key_records, distinct_keys, decode(top.key) AS top_key,
       top.n AS top_key_records, top.n / records AS top_key_share
FROM t LEFT JOIN top USING (topic)
