-- Comma-keyed counter lines whose value is a valid JSON counter.
WITH l AS (SELECT file, line_no, line FROM input_lines
           WHERE starts_with(file, 'in/count/') AND regexp_matches(line, '[^\x00-\x20]')),
s AS (SELECT file, line_no,
             CASE WHEN instr(line, ',') > 0 THEN substr(line, 1, instr(line, ',') - 1) END AS key,
             CASE WHEN instr(line, ',') > 0 THEN substr(line, instr(line, ',') + 1) ELSE line END AS v
      FROM l)
SELECT file, line_no, key, CAST(json_extract(v, '$.count') AS BIGINT) AS count FROM s
WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(v, '$.count') AS BIGINT) IS NOT NULL
