-- Keys added, removed or changed between consecutive extracts.
WITH l AS (
  SELECT rtrim(officer_code, ' ') AS k, * FROM hr_extract WHERE officer_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_ts, rtrim(officer_code, ' ') ORDER BY row_no DESC) = 1
), v AS (
  SELECT extract_ts, lag(extract_ts) OVER (ORDER BY extract_ts) AS prev_ts
  FROM (SELECT DISTINCT extract_ts FROM hr_extract)
), pairs AS (SELECT extract_ts AS ts, prev_ts FROM v WHERE prev_ts IS NOT NULL),
c AS (SELECT p.ts, l.* FROM pairs p JOIN l ON l.extract_ts = p.ts),
q AS (SELECT p.ts, l.* FROM pairs p JOIN l ON l.extract_ts = p.prev_ts),
j AS (
  SELECT coalesce(c.ts, q.ts) AS ts, coalesce(c.k, q.k) AS k,
         c.k IS NOT NULL AS in_c, q.k IS NOT NULL AS in_q,
         list_filter([CASE WHEN c.officer_type IS DISTINCT FROM q.officer_type THEN 'officer_type' END, CASE WHEN c.prefix_name_th IS DISTINCT FROM q.prefix_name_th THEN 'prefix_name_th' END, CASE WHEN c.first_name_th IS DISTINCT FROM q.first_name_th THEN 'first_name_th' END, CASE WHEN c.middle_name_th IS DISTINCT FROM q.middle_name_th THEN 'middle_name_th' END, CASE WHEN c.last_name_th IS DISTINCT FROM q.last_name_th THEN 'last_name_th' END, CASE WHEN c.prefix_name_en IS DISTINCT FROM q.prefix_name_en THEN 'prefix_name_en' END, CASE WHEN c.first_name_en IS DISTINCT FROM q.first_name_en THEN 'first_name_en' END, CASE WHEN c.middle_name_en IS DISTINCT FROM q.middle_name_en THEN 'middle_name_en' END, CASE WHEN c.last_name_en IS DISTINCT FROM q.last_name_en THEN 'last_name_en' END, CASE WHEN c.officer_status_code IS DISTINCT FROM q.officer_status_code THEN 'officer_status_code' END, CASE WHEN c.officer_status_desc IS DISTINCT FROM q.officer_status_desc THEN 'officer_status_desc' END, CASE WHEN c.active_flag IS DISTINCT FROM q.active_flag THEN 'active_flag' END, CASE WHEN c.idcard IS DISTINCT FROM q.idcard THEN 'idcard' END, CASE WHEN c.campus_code IS DISTINCT FROM q.campus_code THEN 'campus_code' END, CASE WHEN c.campus_name_th IS DISTINCT FROM q.campus_name_th THEN 'campus_name_th' END, CASE WHEN c.campus_name_en IS DISTINCT FROM q.campus_name_en THEN 'campus_name_en' END, CASE WHEN c.faculty_code IS DISTINCT FROM q.faculty_code THEN 'faculty_code' END, CASE WHEN c.faculty_name_th IS DISTINCT FROM q.faculty_name_th THEN 'faculty_name_th' END, CASE WHEN c.faculty_name_en IS DISTINCT FROM q.faculty_name_en THEN 'faculty_name_en' END, CASE WHEN c.department_code IS DISTINCT FROM q.department_code THEN 'department_code' END, CASE WHEN c.department_name_th IS DISTINCT FROM q.department_name_th THEN 'department_name_th' END, CASE WHEN c.department_name_en IS DISTINCT FROM q.department_name_en THEN 'department_name_en' END, CASE WHEN c.project_code IS DISTINCT FROM q.project_code THEN 'project_code' END, CASE WHEN c.project_name_th IS DISTINCT FROM q.project_name_th THEN 'project_name_th' END, CASE WHEN c.project_name_en IS DISTINCT FROM q.project_name_en THEN 'project_name_en' END, CASE WHEN c.nontri_account IS DISTINCT FROM q.nontri_account THEN 'nontri_account' END], lambda e: e IS NOT NULL) AS diffs
  FROM c FULL OUTER JOIN q ON c.ts = q.ts AND c.k = q.k
)
SELECT ts AS extract_ts, k AS officer_code,
  CASE WHEN in_c AND NOT in_q THEN 'added' WHEN in_q AND NOT in_c THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_c AND in_q THEN list_sort(diffs) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT (in_c AND in_q AND len(diffs) = 0)
