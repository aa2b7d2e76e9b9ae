-- Non-blank input lines.
SELECT file, line_no, line FROM input_lines WHERE regexp_matches(line, '[^\x00-\x20]')
