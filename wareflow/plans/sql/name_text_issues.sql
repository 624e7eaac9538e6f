-- Name values with stray blanks or invisible characters, one row per issue.
WITH cells AS (
  SELECT extract_ts, row_no, 'prefix_name_th' AS column_name, prefix_name_th AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'first_name_th' AS column_name, first_name_th AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'middle_name_th' AS column_name, middle_name_th AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'last_name_th' AS column_name, last_name_th AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'prefix_name_en' AS column_name, prefix_name_en AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'first_name_en' AS column_name, first_name_en AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'middle_name_en' AS column_name, middle_name_en AS v FROM hr_extract
  UNION ALL SELECT extract_ts, row_no, 'last_name_en' AS column_name, last_name_en AS v FROM hr_extract
)
SELECT extract_ts, row_no, column_name, 'edge_space' AS issue FROM cells
  WHERE regexp_matches(v, '^[ \t\n\r\f\v]|[ \t\n\r\f\v]$')
UNION ALL SELECT extract_ts, row_no, column_name, 'double_space' FROM cells
  WHERE regexp_matches(v, '[ \t\n\r\f\v]{2}')
UNION ALL SELECT extract_ts, row_no, column_name, 'invisible' FROM cells
  WHERE regexp_matches(v, '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00A0}]')
