-- Hourly batches per partition of binary counter records; a bad schema id rejects the batch.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_log
              WHERE topic = 'counters-avro' AND value IS NOT NULL),
ids AS (SELECT DISTINCT schema_id FROM schema_versions WHERE subject = 'counters-avro-value'),
t AS (SELECT "partition", date_trunc('hour', "timestamp") AS batch_start,
             NOT (octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                  AND ('0x' || substr(hex(value), 3, 8))::BIGINT IN (SELECT schema_id FROM ids)) AS bad
      FROM recs)
SELECT "partition", batch_start, count(*) AS records, count(*) FILTER (WHERE bad) AS bad_records,
       count(*) FILTER (WHERE bad) = 0 AS accepted
FROM t GROUP BY ALL
