-- Rows whose national id is not exactly 13 digits, with the reason only.
SELECT extract_ts, row_no,
  CASE WHEN regexp_matches(regexp_replace(idcard, '[- ]', '', 'g'), '^[0-9]{13}$')
       THEN 'separators' ELSE 'malformed' END AS reason
FROM hr_extract
WHERE idcard IS NOT NULL AND NOT regexp_matches(idcard, '^[0-9]{13}$')
