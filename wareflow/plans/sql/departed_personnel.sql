-- Active dimension rows whose key is missing from the earliest extract.
SELECT officer_code, faculty_code, campus_code, created_dt FROM personnel_current
WHERE record_status = 'A' AND rtrim(officer_code, ' ') NOT IN (SELECT rtrim(officer_code, ' ') FROM hr_extract
    WHERE extract_ts = (SELECT min(extract_ts) FROM hr_extract) AND officer_code IS NOT NULL)
