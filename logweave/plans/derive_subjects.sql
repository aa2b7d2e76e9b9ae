-- Subjects of framed binary counter records with a registered id, under three naming strategies.
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM topic_log
              WHERE topic = 'counters-avro' AND value IS NOT NULL AND octet_length(value) >= 5
),
framed AS (SELECT "partition", "offset", hex(value) AS h FROM recs WHERE substr(hex(value), 1, 2) = '00'),
ids AS (SELECT schema_id, min(schema) AS schema FROM schema_versions GROUP BY schema_id),
names AS (SELECT schema_id,
                 CASE WHEN ltrim(schema) LIKE '[%'
                      THEN json_extract_string(schema, '$[0].namespace') || '.' || json_extract_string(schema, '$[0].name')
                      ELSE json_extract_string(schema, '$.namespace') || '.' || json_extract_string(schema, '$.name') END AS rn
          FROM ids)
SELECT "partition", "offset", schema_id, 'counters-avro-value' AS topic_subject, rn AS record_subject,
       'counters-avro-' || rn AS topic_record_subject
FROM framed JOIN names ON names.schema_id = ('0x' || substr(h, 3, 8))::BIGINT
