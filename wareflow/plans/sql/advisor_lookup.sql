-- Earliest extract rows left-joined to every matching advisor link.
SELECT e.row_no, e.officer_code, a.advisor_id
FROM (SELECT * FROM hr_extract WHERE extract_ts = (SELECT min(extract_ts) FROM hr_extract)) e
LEFT JOIN advisor_links a ON rtrim(e.officer_code, ' ') = rtrim(a.officer_code, ' ')
