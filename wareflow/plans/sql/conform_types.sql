-- Extract rows conformed to the staging column types.
WITH c AS (
  SELECT extract_ts, row_no, officer_code, officer_type, active_flag,
    CASE WHEN length(rtrim(officer_code, ' ')) <= 8
         THEN rpad(rtrim(officer_code, ' '), 8, ' ') END AS officer_code_conformed,
    CASE WHEN officer_type BETWEEN -32768 AND 32767
         THEN CAST(officer_type AS SMALLINT) END AS officer_type_conformed,
    CASE WHEN length(rtrim(active_flag, ' ')) <= 1
         THEN rpad(rtrim(active_flag, ' '), 1, ' ') END AS active_flag_conformed
  FROM hr_extract
)
SELECT extract_ts, row_no, officer_code_conformed, officer_type_conformed, active_flag_conformed,
  NOT (officer_code_conformed IS NULL
       OR (officer_type IS NOT NULL AND officer_type_conformed IS NULL)
       OR (active_flag IS NOT NULL AND active_flag_conformed IS NULL)) AS ok
FROM c
