-- Order-detail lines whose JSON value fits the declared schema.
WITH l AS (SELECT file, line_no, line FROM input_lines
           WHERE starts_with(file, 'in/detail/') AND regexp_matches(line, '[^\x00-\x20]')),
s AS (SELECT file, line_no,
             CASE WHEN instr(line, ':') > 0 THEN substr(line, 1, instr(line, ':') - 1) END AS key,
             CASE WHEN instr(line, ':') > 0 THEN substr(line, instr(line, ':') + 1) ELSE line END AS v
      FROM l),
ok AS (SELECT * FROM s WHERE json_valid(v) AND json_type(v) = 'OBJECT'
         AND json_type(v, '$.number') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.number') AS BIGINT) IS NOT NULL
         AND json_type(v, '$.date') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.date') AS INTEGER) IS NOT NULL
         AND json_type(v, '$.shipping_address') = 'VARCHAR'
         AND json_type(v, '$.subtotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         AND json_type(v, '$.shipping_cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         AND json_type(v, '$.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         AND json_type(v, '$.grand_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
SELECT file, line_no, key, CAST(json_extract(v, '$.number') AS BIGINT) AS number,
       CAST(DATE '1970-01-01' + CAST(json_extract(v, '$.date') AS INTEGER) AS DATE) AS order_date,
       json_extract_string(v, '$.shipping_address') AS shipping_address,
       CAST(json_extract(v, '$.subtotal') AS DOUBLE) AS subtotal,
       CAST(json_extract(v, '$.shipping_cost') AS DOUBLE) AS shipping_cost,
       CAST(json_extract(v, '$.tax') AS DOUBLE) AS tax,
       CAST(json_extract(v, '$.grand_total') AS DOUBLE) AS grand_total
FROM ok
