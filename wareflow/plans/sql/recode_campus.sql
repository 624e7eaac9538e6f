-- Campus remap of the earliest extract: Z to S, S to C, once.
SELECT extract_ts, row_no, campus_code, CASE campus_code WHEN 'Z' THEN 'S' WHEN 'S' THEN 'C' ELSE campus_code END AS campus_code_new
FROM hr_extract WHERE extract_ts = (SELECT min(extract_ts) FROM hr_extract)
