-- Counter records unpacked from HTTP produce bodies; bodies with a bad record are rejected whole.
WITH b AS (SELECT request_id, topic, content_type, body FROM produce_requests
           WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
batch AS (
    SELECT request_id, topic, content_type, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS i, body
    FROM b WHERE content_type IN ('application/vnd.records.json.v2+json', 'application/vnd.records.avro.v2+json')
      AND json_type(body, '$.records') = 'ARRAY'
),
elems AS (
    SELECT request_id, topic, content_type, i, json_extract(body, '$.records[' || i || ']') AS e FROM batch
),
counted AS (
    SELECT *, CASE WHEN content_type = 'application/vnd.records.json.v2+json' THEN '$.value.count'
                   ELSE '$.value.TallyInfo.count' END AS cp FROM elems
),
good AS (
    SELECT * FROM counted WHERE json_type(e, cp) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, cp) AS BIGINT) IS NOT NULL
),
bad_requests AS (
    SELECT DISTINCT request_id FROM counted
    WHERE NOT (json_type(e, cp) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, cp) AS BIGINT) IS NOT NULL)
)
SELECT request_id, CAST(i AS INTEGER) AS record_index, topic,
       CASE WHEN content_type = 'application/vnd.records.json.v2+json' AND json_type(e, '$.key') = 'VARCHAR'
            THEN json_extract_string(e, '$.key') END AS key,
       CAST(json_extract(e, cp) AS BIGINT) AS count
FROM good WHERE request_id NOT IN (SELECT request_id FROM bad_requests)
UNION ALL
SELECT request_id, 0, topic, json_extract_string(body, '$.key.data'), CAST(json_extract(body, '$.value.data.count') AS BIGINT)
FROM b WHERE content_type = 'application/json'
  AND json_type(body, '$.value.data.count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(body, '$.value.data.count') AS BIGINT) IS NOT NULL
