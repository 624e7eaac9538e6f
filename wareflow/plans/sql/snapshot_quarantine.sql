-- Extract rows that cannot be loaded, one row per broken rule.
WITH r AS (
  SELECT extract_ts, row_no, officer_code, officer_type, rtrim(officer_code, ' ') AS k,
         count(*) OVER (PARTITION BY extract_ts, rtrim(officer_code, ' ')) AS n
  FROM hr_extract
)
SELECT extract_ts, row_no, officer_code, 'null_key' AS reason FROM r WHERE officer_code IS NULL
UNION ALL SELECT extract_ts, row_no, officer_code, 'long_key' FROM r WHERE length(k) > 8
UNION ALL SELECT extract_ts, row_no, officer_code, 'bad_type' FROM r
  WHERE officer_type NOT BETWEEN -32768 AND 32767
UNION ALL SELECT extract_ts, row_no, officer_code, 'duplicate_key' FROM r WHERE k IS NOT NULL AND n > 1
