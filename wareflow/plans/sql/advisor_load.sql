-- Active advisees per advisor after the staged sync.
WITH st AS (
-- Staged sync of the earliest extract: advisor lookup, campus recode, checks, soft-delete merge.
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
),
tgt AS (SELECT rtrim(officer_code, ' ') AS k, * FROM personnel_current),
merged AS (
  SELECT
    CASE WHEN length(coalesce(s.k, t.k)) >= 8 THEN coalesce(s.k, t.k) ELSE rpad(coalesce(s.k, t.k), 8, ' ') END AS officer_code,
    CAST(CASE WHEN s.k IS NOT NULL THEN s.officer_type ELSE t.officer_type END AS SMALLINT) AS officer_type,
    CASE WHEN s.k IS NOT NULL THEN s.prefix_name_th ELSE t.prefix_name_th END AS prefix_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.first_name_th ELSE t.first_name_th END AS first_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.middle_name_th ELSE t.middle_name_th END AS middle_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.last_name_th ELSE t.last_name_th END AS last_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.prefix_name_en ELSE t.prefix_name_en END AS prefix_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.first_name_en ELSE t.first_name_en END AS first_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.middle_name_en ELSE t.middle_name_en END AS middle_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.last_name_en ELSE t.last_name_en END AS last_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.officer_status_code ELSE t.officer_status_code END AS officer_status_code,
    CASE WHEN s.k IS NOT NULL THEN s.officer_status_desc ELSE t.officer_status_desc END AS officer_status_desc,
    CASE WHEN s.k IS NOT NULL THEN s.active_flag ELSE t.active_flag END AS active_flag,
    CASE WHEN s.k IS NOT NULL THEN s.idcard ELSE t.idcard END AS idcard,
    CASE WHEN s.k IS NOT NULL THEN s.campus_code ELSE t.campus_code END AS campus_code,
    CASE WHEN s.k IS NOT NULL THEN s.campus_name_th ELSE t.campus_name_th END AS campus_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.campus_name_en ELSE t.campus_name_en END AS campus_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.faculty_code ELSE t.faculty_code END AS faculty_code,
    CASE WHEN s.k IS NOT NULL THEN s.faculty_name_th ELSE t.faculty_name_th END AS faculty_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.faculty_name_en ELSE t.faculty_name_en END AS faculty_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.department_code ELSE t.department_code END AS department_code,
    CASE WHEN s.k IS NOT NULL THEN s.department_name_th ELSE t.department_name_th END AS department_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.department_name_en ELSE t.department_name_en END AS department_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.project_code ELSE t.project_code END AS project_code,
    CASE WHEN s.k IS NOT NULL THEN s.project_name_th ELSE t.project_name_th END AS project_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.project_name_en ELSE t.project_name_en END AS project_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.nontri_account ELSE t.nontri_account END AS nontri_account,
    CASE WHEN s.k IS NOT NULL THEN s.advisor_id ELSE t.advisor_id END AS advisor_id,
    CASE WHEN t.k IS NOT NULL THEN t.created_dt ELSE (SELECT ts FROM run) END AS created_dt,
    CASE WHEN s.k IS NOT NULL THEN (SELECT ts FROM run) ELSE t.updated_dt END AS updated_dt,
    (SELECT ts FROM run) AS data_updated_dt,
    CASE WHEN s.k IS NOT NULL THEN 'A' ELSE 'I' END AS record_status
  FROM tgt t FULL OUTER JOIN src s ON t.k = s.k
)
SELECT * FROM merged WHERE NOT ((SELECT n FROM bad) > 0)
UNION ALL
SELECT officer_code, CAST(officer_type AS SMALLINT) AS officer_type, prefix_name_th, first_name_th, middle_name_th, last_name_th, prefix_name_en, first_name_en, middle_name_en, last_name_en, officer_status_code, officer_status_desc, active_flag, idcard, campus_code, campus_name_th, campus_name_en, faculty_code, faculty_name_th, faculty_name_en, department_code, department_name_th, department_name_en, project_code, project_name_th, project_name_en, nontri_account, advisor_id, created_dt, updated_dt, data_updated_dt, record_status
FROM personnel_current WHERE ((SELECT n FROM bad) > 0)

), act AS (SELECT * FROM st WHERE record_status = 'A')
SELECT advisor_id, count(*) AS advisees,
       rtrim(advisor_id, ' ') IN (SELECT rtrim(officer_code, ' ') FROM act) AS advisor_active
FROM act WHERE advisor_id IS NOT NULL
GROUP BY advisor_id
