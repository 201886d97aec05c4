WITH per_line AS (
  SELECT source_file, line_no, count(*) AS copies, max(exported_at) AS exported_at,
         bool_and(reason IS NULL) AS valid
  FROM lines GROUP BY source_file, line_no
),
kept AS (SELECT DISTINCT source_file, line_no FROM winners)
SELECT p.source_file, max(p.exported_at) AS exported_at, count(*) AS lines,
       sum(p.copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE p.valid) AS valid_lines,
       count(*) FILTER (WHERE NOT p.valid) AS quarantined_lines,
       count(k.line_no) AS kept_lines
FROM per_line p LEFT JOIN kept k USING (source_file, line_no)
GROUP BY p.source_file
