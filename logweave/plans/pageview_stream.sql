-- Page views decoded with the declared schema; values that are not JSON objects excluded.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", key, decode(value) AS v FROM topic_log
              WHERE topic = 'pageviews' AND value IS NOT NULL)
SELECT "partition", "offset", "timestamp", decode(key) AS key,
       CASE WHEN json_type(v, '$.viewtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.viewtime') AS BIGINT) END AS viewtime,
       CASE WHEN json_type(v, '$.userid') = 'VARCHAR' THEN json_extract_string(v, '$.userid') END AS userid,
       CASE WHEN json_type(v, '$.pageid') = 'VARCHAR' THEN json_extract_string(v, '$.pageid') END AS pageid
FROM recs WHERE json_valid(v) AND json_type(v) = 'OBJECT'
