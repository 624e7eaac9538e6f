-- Inactive dimension rows whose key is back in the earliest extract.
SELECT officer_code, created_dt, updated_dt AS last_seen FROM personnel_current
WHERE record_status = 'I' AND rtrim(officer_code, ' ') IN (SELECT rtrim(officer_code, ' ') FROM hr_extract
    WHERE extract_ts = (SELECT min(extract_ts) FROM hr_extract) AND officer_code IS NOT NULL)
