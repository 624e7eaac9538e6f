-- Type-2 history: one version per unbroken run of identical attributes.
WITH l AS (
  SELECT rtrim(officer_code, ' ') AS k, * FROM hr_extract WHERE officer_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_ts, rtrim(officer_code, ' ') ORDER BY row_no DESC) = 1
), v AS (
  SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS idx
  FROM (SELECT DISTINCT extract_ts FROM hr_extract)
), x AS (SELECT l.*, v.idx FROM l JOIN v USING (extract_ts)),
m AS (
  SELECT x.*, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1 OR lag(officer_type) OVER w IS DISTINCT FROM officer_type OR lag(prefix_name_th) OVER w IS DISTINCT FROM prefix_name_th OR lag(first_name_th) OVER w IS DISTINCT FROM first_name_th OR lag(middle_name_th) OVER w IS DISTINCT FROM middle_name_th OR lag(last_name_th) OVER w IS DISTINCT FROM last_name_th OR lag(prefix_name_en) OVER w IS DISTINCT FROM prefix_name_en OR lag(first_name_en) OVER w IS DISTINCT FROM first_name_en OR lag(middle_name_en) OVER w IS DISTINCT FROM middle_name_en OR lag(last_name_en) OVER w IS DISTINCT FROM last_name_en OR lag(officer_status_code) OVER w IS DISTINCT FROM officer_status_code OR lag(officer_status_desc) OVER w IS DISTINCT FROM officer_status_desc OR lag(active_flag) OVER w IS DISTINCT FROM active_flag OR lag(idcard) OVER w IS DISTINCT FROM idcard OR lag(campus_code) OVER w IS DISTINCT FROM campus_code OR lag(campus_name_th) OVER w IS DISTINCT FROM campus_name_th OR lag(campus_name_en) OVER w IS DISTINCT FROM campus_name_en OR lag(faculty_code) OVER w IS DISTINCT FROM faculty_code OR lag(faculty_name_th) OVER w IS DISTINCT FROM faculty_name_th OR lag(faculty_name_en) OVER w IS DISTINCT FROM faculty_name_en OR lag(department_code) OVER w IS DISTINCT FROM department_code OR lag(department_name_th) OVER w IS DISTINCT FROM department_name_th OR lag(department_name_en) OVER w IS DISTINCT FROM department_name_en OR lag(project_code) OVER w IS DISTINCT FROM project_code OR lag(project_name_th) OVER w IS DISTINCT FROM project_name_th OR lag(project_name_en) OVER w IS DISTINCT FROM project_name_en OR lag(nontri_account) OVER w IS DISTINCT FROM nontri_account
                   THEN 1 ELSE 0 END AS st
  FROM x WINDOW w AS (PARTITION BY k ORDER BY idx)
), g AS (SELECT m.*, sum(st) OVER (PARTITION BY k ORDER BY idx) AS grp FROM m),
r AS (SELECT k, grp, min(idx) AS fi, max(idx) AS ti FROM g GROUP BY k, grp)
SELECT CASE WHEN length(r.k) >= 8 THEN r.k ELSE rpad(r.k, 8, ' ') END AS officer_code,
       g.officer_type, g.prefix_name_th, g.first_name_th, g.middle_name_th, g.last_name_th, g.prefix_name_en, g.first_name_en, g.middle_name_en, g.last_name_en, g.officer_status_code, g.officer_status_desc, g.active_flag, g.idcard, g.campus_code, g.campus_name_th, g.campus_name_en, g.faculty_code, g.faculty_name_th, g.faculty_name_en, g.department_code, g.department_name_th, g.department_name_en, g.project_code, g.project_name_th, g.project_name_en, g.nontri_account,
       vf.extract_ts AS valid_from, vt.extract_ts AS valid_to, vt.extract_ts IS NULL AS is_current
FROM r
JOIN g ON g.k = r.k AND g.idx = r.fi
JOIN v vf ON vf.idx = r.fi
LEFT JOIN v vt ON vt.idx = r.ti + 1
