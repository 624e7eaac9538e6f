-- Per payload column: staff whose value the first sync will change.
WITH s0 AS (
  SELECT rtrim(officer_code, ' ') AS k, * FROM hr_extract
  WHERE extract_ts = (SELECT min(extract_ts) FROM hr_extract) AND officer_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rtrim(officer_code, ' ') ORDER BY row_no DESC) = 1
), t0 AS (SELECT rtrim(officer_code, ' ') AS k, * FROM personnel_current),
j AS (SELECT s.officer_type AS s_officer_type, t.officer_type AS t_officer_type, s.prefix_name_th AS s_prefix_name_th, t.prefix_name_th AS t_prefix_name_th, s.first_name_th AS s_first_name_th, t.first_name_th AS t_first_name_th, s.middle_name_th AS s_middle_name_th, t.middle_name_th AS t_middle_name_th, s.last_name_th AS s_last_name_th, t.last_name_th AS t_last_name_th, s.prefix_name_en AS s_prefix_name_en, t.prefix_name_en AS t_prefix_name_en, s.first_name_en AS s_first_name_en, t.first_name_en AS t_first_name_en, s.middle_name_en AS s_middle_name_en, t.middle_name_en AS t_middle_name_en, s.last_name_en AS s_last_name_en, t.last_name_en AS t_last_name_en, s.officer_status_code AS s_officer_status_code, t.officer_status_code AS t_officer_status_code, s.officer_status_desc AS s_officer_status_desc, t.officer_status_desc AS t_officer_status_desc, s.active_flag AS s_active_flag, t.active_flag AS t_active_flag, s.idcard AS s_idcard, t.idcard AS t_idcard, s.campus_code AS s_campus_code, t.campus_code AS t_campus_code, s.campus_name_th AS s_campus_name_th, t.campus_name_th AS t_campus_name_th, s.campus_name_en AS s_campus_name_en, t.campus_name_en AS t_campus_name_en, s.faculty_code AS s_faculty_code, t.faculty_code AS t_faculty_code, s.faculty_name_th AS s_faculty_name_th, t.faculty_name_th AS t_faculty_name_th, s.faculty_name_en AS s_faculty_name_en, t.faculty_name_en AS t_faculty_name_en, s.department_code AS s_department_code, t.department_code AS t_department_code, s.department_name_th AS s_department_name_th, t.department_name_th AS t_department_name_th, s.department_name_en AS s_department_name_en, t.department_name_en AS t_department_name_en, s.project_code AS s_project_code, t.project_code AS t_project_code, s.project_name_th AS s_project_name_th, t.project_name_th AS t_project_name_th, s.project_name_en AS s_project_name_en, t.project_name_en AS t_project_name_en, s.nontri_account AS s_nontri_account, t.nontri_account AS t_nontri_account FROM s0 s JOIN t0 t ON s.k = t.k)
SELECT 'officer_type' AS column_name, count(*) FILTER (WHERE s_officer_type IS DISTINCT FROM t_officer_type) AS changed FROM j
UNION ALL SELECT 'prefix_name_th' AS column_name, count(*) FILTER (WHERE s_prefix_name_th IS DISTINCT FROM t_prefix_name_th) AS changed FROM j
UNION ALL SELECT 'first_name_th' AS column_name, count(*) FILTER (WHERE s_first_name_th IS DISTINCT FROM t_first_name_th) AS changed FROM j
UNION ALL SELECT 'middle_name_th' AS column_name, count(*) FILTER (WHERE s_middle_name_th IS DISTINCT FROM t_middle_name_th) AS changed FROM j
UNION ALL SELECT 'last_name_th' AS column_name, count(*) FILTER (WHERE s_last_name_th IS DISTINCT FROM t_last_name_th) AS changed FROM j
UNION ALL SELECT 'prefix_name_en' AS column_name, count(*) FILTER (WHERE s_prefix_name_en IS DISTINCT FROM t_prefix_name_en) AS changed FROM j
UNION ALL SELECT 'first_name_en' AS column_name, count(*) FILTER (WHERE s_first_name_en IS DISTINCT FROM t_first_name_en) AS changed FROM j
UNION ALL SELECT 'middle_name_en' AS column_name, count(*) FILTER (WHERE s_middle_name_en IS DISTINCT FROM t_middle_name_en) AS changed FROM j
UNION ALL SELECT 'last_name_en' AS column_name, count(*) FILTER (WHERE s_last_name_en IS DISTINCT FROM t_last_name_en) AS changed FROM j
UNION ALL SELECT 'officer_status_code' AS column_name, count(*) FILTER (WHERE s_officer_status_code IS DISTINCT FROM t_officer_status_code) AS changed FROM j
UNION ALL SELECT 'officer_status_desc' AS column_name, count(*) FILTER (WHERE s_officer_status_desc IS DISTINCT FROM t_officer_status_desc) AS changed FROM j
UNION ALL SELECT 'active_flag' AS column_name, count(*) FILTER (WHERE s_active_flag IS DISTINCT FROM t_active_flag) AS changed FROM j
UNION ALL SELECT 'idcard' AS column_name, count(*) FILTER (WHERE s_idcard IS DISTINCT FROM t_idcard) AS changed FROM j
UNION ALL SELECT 'campus_code' AS column_name, count(*) FILTER (WHERE s_campus_code IS DISTINCT FROM t_campus_code) AS changed FROM j
UNION ALL SELECT 'campus_name_th' AS column_name, count(*) FILTER (WHERE s_campus_name_th IS DISTINCT FROM t_campus_name_th) AS changed FROM j
UNION ALL SELECT 'campus_name_en' AS column_name, count(*) FILTER (WHERE s_campus_name_en IS DISTINCT FROM t_campus_name_en) AS changed FROM j
UNION ALL SELECT 'faculty_code' AS column_name, count(*) FILTER (WHERE s_faculty_code IS DISTINCT FROM t_faculty_code) AS changed FROM j
UNION ALL SELECT 'faculty_name_th' AS column_name, count(*) FILTER (WHERE s_faculty_name_th IS DISTINCT FROM t_faculty_name_th) AS changed FROM j
UNION ALL SELECT 'faculty_name_en' AS column_name, count(*) FILTER (WHERE s_faculty_name_en IS DISTINCT FROM t_faculty_name_en) AS changed FROM j
UNION ALL SELECT 'department_code' AS column_name, count(*) FILTER (WHERE s_department_code IS DISTINCT FROM t_department_code) AS changed FROM j
UNION ALL SELECT 'department_name_th' AS column_name, count(*) FILTER (WHERE s_department_name_th IS DISTINCT FROM t_department_name_th) AS changed FROM j
UNION ALL SELECT 'department_name_en' AS column_name, count(*) FILTER (WHERE s_department_name_en IS DISTINCT FROM t_department_name_en) AS changed FROM j
UNION ALL SELECT 'project_code' AS column_name, count(*) FILTER (WHERE s_project_code IS DISTINCT FROM t_project_code) AS changed FROM j
UNION ALL SELECT 'project_name_th' AS column_name, count(*) FILTER (WHERE s_project_name_th IS DISTINCT FROM t_project_name_th) AS changed FROM j
UNION ALL SELECT 'project_name_en' AS column_name, count(*) FILTER (WHERE s_project_name_en IS DISTINCT FROM t_project_name_en) AS changed FROM j
UNION ALL SELECT 'nontri_account' AS column_name, count(*) FILTER (WHERE s_nontri_account IS DISTINCT FROM t_nontri_account) AS changed FROM j
