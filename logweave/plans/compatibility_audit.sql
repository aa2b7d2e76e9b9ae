-- BACKWARD audit of schema 100002 against counters-avro-value: only the latest version is checked;
-- the candidate must read it (shared fields equal or widened, missing ones defaulted).
WITH v AS (SELECT DISTINCT version, schema_id, schema FROM schema_versions WHERE subject = 'counters-avro-value'),
cand AS (SELECT min(schema) AS schema FROM schema_versions WHERE schema_id = 100002),
rf AS (SELECT r.name, r.type, json_exists(x.j, '$.default') AS has_default
        FROM (SELECT unnest(json_extract(schema, '$.fields[*]')) AS j FROM cand) x,
             LATERAL (SELECT json_extract_string(x.j, '$.name') AS name, json_extract_string(x.j, '$.type') AS type) r),
wf AS (SELECT v.version, json_extract_string(x.j, '$.name') AS name, json_extract_string(x.j, '$.type') AS type
       FROM v, LATERAL (SELECT unnest(json_extract(v.schema, '$.fields[*]')) AS j) x),
pairs AS (SELECT v.version, r.name, r.type AS r_type, r.has_default, w.type AS w_type
          FROM v JOIN rf r ON TRUE LEFT JOIN wf w ON w.version = v.version AND w.name = r.name),
verdict AS (SELECT version, bool_and(CASE WHEN w_type IS NULL THEN has_default
                                          ELSE w_type = r_type OR (w_type, r_type) IN
                                               (('int', 'long'), ('int', 'float'), ('int', 'double'),
                                                ('long', 'float'), ('long', 'double'), ('float', 'double')) END) AS ok
            FROM pairs GROUP BY version),
recs AS (SELECT DISTINCT "partition", "offset", ('0x' || substr(hex(value), 3, 8))::BIGINT AS sid FROM topic_log
         WHERE topic = 'counters-avro' AND value IS NOT NULL AND octet_length(value) >= 5
           AND substr(hex(value), 1, 2) = '00'),
counts AS (SELECT sid, count(*) AS records FROM recs GROUP BY sid)
SELECT v.version, v.schema_id, v.version = (SELECT max(version) FROM v) AS checked,
       CASE WHEN v.version = (SELECT max(version) FROM v) THEN coalesce(verdict.ok, TRUE) END AS compatible,
       coalesce(counts.records, 0) AS records
FROM v LEFT JOIN verdict USING (version) LEFT JOIN counts ON counts.sid = v.schema_id
