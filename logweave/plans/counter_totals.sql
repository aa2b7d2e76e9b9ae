-- Sum and number of valid JSON counts per key.
WITH recs AS (SELECT DISTINCT "partition", "offset", key, decode(value) AS v FROM topic_log
              WHERE topic = 'counters' AND key IS NOT NULL AND value IS NOT NULL),
ok AS (SELECT key, CAST(json_extract(v, '$.count') AS BIGINT) AS c FROM recs
       WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.count') AS BIGINT) IS NOT NULL)
SELECT decode(key) AS key, sum(c)::BIGINT AS total, count(*) AS records FROM ok GROUP BY key
