-- Per key, what the staged sync of the earliest extract does to it.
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
j AS (
  SELECT coalesce(s.k, t.k) AS k, s.k IS NOT NULL AS in_s, t.k IS NOT NULL AS in_t, t.record_status AS st,
         list_filter([CASE WHEN s.officer_type IS DISTINCT FROM CAST(t.officer_type AS SMALLINT) THEN 'officer_type' END, CASE WHEN s.prefix_name_th IS DISTINCT FROM CAST(t.prefix_name_th AS VARCHAR) THEN 'prefix_name_th' END, CASE WHEN s.first_name_th IS DISTINCT FROM CAST(t.first_name_th AS VARCHAR) THEN 'first_name_th' END, CASE WHEN s.middle_name_th IS DISTINCT FROM CAST(t.middle_name_th AS VARCHAR) THEN 'middle_name_th' END, CASE WHEN s.last_name_th IS DISTINCT FROM CAST(t.last_name_th AS VARCHAR) THEN 'last_name_th' END, CASE WHEN s.prefix_name_en IS DISTINCT FROM CAST(t.prefix_name_en AS VARCHAR) THEN 'prefix_name_en' END, CASE WHEN s.first_name_en IS DISTINCT FROM CAST(t.first_name_en AS VARCHAR) THEN 'first_name_en' END, CASE WHEN s.middle_name_en IS DISTINCT FROM CAST(t.middle_name_en AS VARCHAR) THEN 'middle_name_en' END, CASE WHEN s.last_name_en IS DISTINCT FROM CAST(t.last_name_en AS VARCHAR) THEN 'last_name_en' END, CASE WHEN s.officer_status_code IS DISTINCT FROM CAST(t.officer_status_code AS VARCHAR) THEN 'officer_status_code' END, CASE WHEN s.officer_status_desc IS DISTINCT FROM CAST(t.officer_status_desc AS VARCHAR) THEN 'officer_status_desc' END, CASE WHEN s.active_flag IS DISTINCT FROM CAST(t.active_flag AS VARCHAR) THEN 'active_flag' END, CASE WHEN s.idcard IS DISTINCT FROM CAST(t.idcard AS VARCHAR) THEN 'idcard' END, CASE WHEN s.campus_code IS DISTINCT FROM CAST(t.campus_code AS VARCHAR) THEN 'campus_code' END, CASE WHEN s.campus_name_th IS DISTINCT FROM CAST(t.campus_name_th AS VARCHAR) THEN 'campus_name_th' END, CASE WHEN s.campus_name_en IS DISTINCT FROM CAST(t.campus_name_en AS VARCHAR) THEN 'campus_name_en' END, CASE WHEN s.faculty_code IS DISTINCT FROM CAST(t.faculty_code AS VARCHAR) THEN 'faculty_code' END, CASE WHEN s.faculty_name_th IS DISTINCT FROM CAST(t.faculty_name_th AS VARCHAR) THEN 'faculty_name_th' END, CASE WHEN s.faculty_name_en IS DISTINCT FROM CAST(t.faculty_name_en AS VARCHAR) THEN 'faculty_name_en' END, CASE WHEN s.department_code IS DISTINCT FROM CAST(t.department_code AS VARCHAR) THEN 'department_code' END, CASE WHEN s.department_name_th IS DISTINCT FROM CAST(t.department_name_th AS VARCHAR) THEN 'department_name_th' END, CASE WHEN s.department_name_en IS DISTINCT FROM CAST(t.department_name_en AS VARCHAR) THEN 'department_name_en' END, CASE WHEN s.project_code IS DISTINCT FROM CAST(t.project_code AS VARCHAR) THEN 'project_code' END, CASE WHEN s.project_name_th IS DISTINCT FROM CAST(t.project_name_th AS VARCHAR) THEN 'project_name_th' END, CASE WHEN s.project_name_en IS DISTINCT FROM CAST(t.project_name_en AS VARCHAR) THEN 'project_name_en' END, CASE WHEN s.nontri_account IS DISTINCT FROM CAST(t.nontri_account AS VARCHAR) THEN 'nontri_account' END, CASE WHEN s.advisor_id IS DISTINCT FROM CAST(t.advisor_id AS VARCHAR) THEN 'advisor_id' END], lambda e: e IS NOT NULL) AS diffs
  FROM src s FULL OUTER JOIN tgt t ON s.k = t.k
),
a AS (
  SELECT k, CASE WHEN in_s AND NOT in_t THEN 'insert'
                 WHEN in_s AND st = 'I' THEN 'reactivate'
                 WHEN in_s THEN 'update'
                 WHEN st = 'A' THEN 'deactivate' END AS action,
         CASE WHEN in_s AND in_t THEN list_sort(diffs) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
  FROM j
)
SELECT CASE WHEN length(k) >= 8 THEN k ELSE rpad(k, 8, ' ') END AS officer_code, action, changed_columns
FROM a WHERE action IS NOT NULL AND (SELECT n FROM bad) = 0
