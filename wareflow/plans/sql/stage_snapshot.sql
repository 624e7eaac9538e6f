-- Staging table after loading the earliest extract (empty when a check fails).
WITH run AS (SELECT min(extract_ts) AS ts FROM hr_extract),
ex AS (SELECT * FROM hr_extract WHERE extract_ts = (SELECT ts FROM run)),
adv AS (SELECT rtrim(officer_code, ' ') AS k, advisor_id FROM advisor_links WHERE officer_code IS NOT NULL),
src AS (
  SELECT rtrim(e.officer_code, ' ') AS k, e.officer_type, e.prefix_name_th, e.first_name_th, e.middle_name_th, e.last_name_th, e.prefix_name_en, e.first_name_en, e.middle_name_en, e.last_name_en, e.officer_status_code, e.officer_status_desc, e.active_flag, e.idcard, CASE e.campus_code WHEN 'Z' THEN 'S' WHEN 'S' THEN 'C' ELSE e.campus_code END AS campus_code, e.campus_name_th, e.campus_name_en, e.faculty_code, e.faculty_name_th, e.faculty_name_en, e.department_code, e.department_name_th, e.department_name_en, e.project_code, e.project_name_th, e.project_name_en, e.nontri_account, a.advisor_id
  FROM ex e LEFT JOIN adv a ON rtrim(e.officer_code, ' ') = a.k
),
bad AS (
  SELECT (SELECT count(*) FROM src WHERE k IS NULL OR length(k) > 8
            OR officer_type NOT BETWEEN -32768 AND 32767)
       + (SELECT count(*) FROM (SELECT k FROM src WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS n
)
SELECT CASE WHEN length(k) >= 8 THEN k ELSE rpad(k, 8, ' ') END AS officer_code, CAST(officer_type AS SMALLINT) AS officer_type, prefix_name_th, first_name_th, middle_name_th, last_name_th, prefix_name_en, first_name_en, middle_name_en, last_name_en, officer_status_code, officer_status_desc, active_flag, idcard, campus_code, campus_name_th, campus_name_en, faculty_code, faculty_name_th, faculty_name_en, department_code, department_name_th, department_name_en, project_code, project_name_th, project_name_en, nontri_account, advisor_id
FROM src WHERE (SELECT n FROM bad) = 0
